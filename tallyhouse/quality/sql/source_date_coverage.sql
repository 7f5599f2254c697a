-- uses: valid_days
WITH keys AS (
  SELECT 'bank_account' AS source, date FROM bank_account
  UNION ALL SELECT 'bank_loan', date FROM bank_loan
  UNION ALL SELECT 'bank_trans', date FROM bank_trans
)
SELECT table_name, count(date_full) AS valid_dates, count(k.date) - count(date_full) AS invalid_dates,
       count(source) - count(k.date) AS null_dates, min(date_full) AS min_date, max(date_full) AS max_date
FROM (VALUES ('bank_account'), ('bank_loan'), ('bank_trans'), ('all')) AS names(table_name)
LEFT JOIN keys k ON table_name IN (source, 'all')
LEFT JOIN valid_days d ON d.date = k.date
GROUP BY table_name
