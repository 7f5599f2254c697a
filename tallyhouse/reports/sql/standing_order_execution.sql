-- uses: valid_days
SELECT o.order_id, o.account_id, count(DISTINCT t.trans_id) AS executions,
       min(date_full) AS first_date, max(date_full) AS last_date
FROM bank_order o
LEFT JOIN bank_trans t
  ON t.account_id = o.account_id AND t.bank = o.bank_to AND t.account = o.account_to
 AND CAST(t.amount AS DECIMAL(18, 2)) = CAST(o.amount AS DECIMAL(18, 2))
LEFT JOIN valid_days d ON d.date = t.date
GROUP BY ALL
