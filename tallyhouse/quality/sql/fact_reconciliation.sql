-- uses: account_keys, valid_days
SELECT source,
       CASE WHEN a.account_id IS NULL THEN 'no_account'
            WHEN copies IS NULL THEN 'no_disposition'
            WHEN date_full IS NULL THEN 'invalid_date'
            WHEN a2 IS NULL THEN 'no_district'
            ELSE 'reported' END AS outcome,
       count(*) AS source_rows, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS source_amount,
       CAST(coalesce(sum(copies), 0) AS BIGINT) AS fact_rows,
       CAST(coalesce(sum(amount * copies), 0) AS DOUBLE) AS fact_amount
FROM (SELECT 'bank_trans' AS source, account_id, date, CAST(amount AS DECIMAL(18, 2)) AS amount FROM bank_trans
      UNION ALL SELECT 'bank_loan', account_id, date, CAST(amount AS DECIMAL(18, 2)) FROM bank_loan) s
LEFT JOIN bank_account a ON a.account_id = s.account_id
LEFT JOIN (SELECT account_id, count(*) AS copies FROM account_keys GROUP BY ALL) k ON k.account_id = s.account_id
LEFT JOIN valid_days d ON d.date = s.date
LEFT JOIN bank_district ON a1 = a.district_id
GROUP BY ALL
