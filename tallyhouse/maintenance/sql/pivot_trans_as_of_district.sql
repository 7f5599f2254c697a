-- uses: dated_trans, effective_account_changes
SELECT a2 AS region, year, count(*) AS trans_count, CAST(coalesce(sum(money), 0) AS DOUBLE) AS amount
FROM dated_trans f
ASOF LEFT JOIN effective_account_changes c
  ON c.account_id = f.account_id AND c.changed_at <= CAST(f.date_full AS TIMESTAMP)
JOIN bank_district ON a1 = CASE WHEN c.change_id IS NULL THEN f.district_id ELSE c.district_id END
WHERE a2 IS NOT NULL
GROUP BY ALL
