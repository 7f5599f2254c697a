-- uses: reliability_features, fact_loan
SELECT band, count(*) AS borrower_count, min(total_transactions) AS min_transactions,
       max(total_transactions) AS max_transactions, avg(avg_balance) AS mean_balance,
       avg(loan_status) AS mean_loan_status, count(*) FILTER (troubled) AS troubled_count
FROM (
  SELECT *, client_id IN (SELECT client_id FROM fact_loan WHERE status IN ('B', 'D')) AS troubled,
         CAST(5 * (row_number() OVER (ORDER BY total_transactions, client_id) - 1) // count(*) OVER () + 1 AS INT) AS band
  FROM reliability_features WHERE has_loan = 1
)
GROUP BY band
