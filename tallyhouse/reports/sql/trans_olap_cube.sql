-- uses: dated_trans, client_age
SELECT CAST(grouping(year, age_band, frequency, has_loan) AS INT) AS level_mask,
       year, age_band, frequency, has_loan, count(*) AS trans_count,
       CAST(coalesce(sum(money), 0) AS DOUBLE) AS trans_amount, count(DISTINCT client_id) AS client_count
FROM (
  SELECT f.year, CAST(floor(c.age / 10) * 10 AS INT) AS age_band, a.frequency, f.money, f.client_id,
         CAST(EXISTS (SELECT 1 FROM bank_loan l WHERE l.account_id = f.account_id) AS INT) AS has_loan
  FROM dated_trans f
  JOIN bank_account a ON a.account_id = f.account_id
  LEFT JOIN client_age c ON c.client_id = f.client_id
)
GROUP BY CUBE (year, age_band, frequency, has_loan)
HAVING count(*) > 0
