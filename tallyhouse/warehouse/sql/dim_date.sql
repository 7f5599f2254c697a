-- uses: valid_days
WITH seen AS (
  SELECT date_full
  FROM (SELECT date FROM bank_account UNION SELECT date FROM bank_loan UNION SELECT date FROM bank_trans)
  JOIN valid_days USING (date)
)
SELECT * FROM valid_days
WHERE date_full BETWEEN (SELECT min(date_full) FROM seen) AND (SELECT max(date_full) FROM seen)
