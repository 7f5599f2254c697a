-- uses: valid_days
SELECT l.loan_id, l.status, count(t.amount) AS total_transactions, avg(t.balance) AS avg_balance,
       min(t.balance) AS min_balance,
       last(t.balance ORDER BY t.date_full, t.trans_id) FILTER (t.balance IS NOT NULL) AS last_balance
FROM (SELECT * FROM bank_loan JOIN valid_days USING (date)) l
LEFT JOIN (SELECT DISTINCT * FROM bank_trans JOIN valid_days USING (date)) t
  ON t.account_id = l.account_id AND t.date_full < l.date_full
GROUP BY ALL
