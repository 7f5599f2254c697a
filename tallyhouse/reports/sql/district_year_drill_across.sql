-- uses: dated_trans, dated_loans
WITH cells AS (
  SELECT district_id, year, coalesce(postings, 0) AS trans_count,
         CAST(coalesce(volume, 0) AS DOUBLE) AS trans_amount, coalesce(loans, 0) AS loan_count,
         CAST(coalesce(lent, 0) AS BIGINT) AS loan_amount
  FROM (SELECT district_id, year, count(*) AS postings, sum(money) AS volume FROM dated_trans GROUP BY ALL)
  FULL JOIN (SELECT district_id, year, count(*) AS loans, sum(amount) AS lent FROM dated_loans GROUP BY ALL)
  USING (district_id, year)
)
SELECT c.district_id, c.year, a2 AS region, c.trans_count, c.trans_amount, c.loan_count, c.loan_amount,
       CASE WHEN a4 > 0 THEN c.trans_amount / a4 END AS amount_per_inhabitant,
       earlier.trans_amount AS previous_trans_amount
FROM cells c
JOIN bank_district ON a1 = c.district_id
LEFT JOIN cells earlier ON earlier.district_id = c.district_id AND earlier.year = c.year - 1
