-- uses: fact_loan
SELECT client_id, 1 AS has_loan, avg(amount) AS avg_loan_amount,
       avg(CASE status WHEN 'A' THEN 0 WHEN 'B' THEN 1 WHEN 'C' THEN 2 WHEN 'D' THEN 3 END) AS loan_status
FROM fact_loan
WHERE client_id IS NOT NULL
GROUP BY client_id
