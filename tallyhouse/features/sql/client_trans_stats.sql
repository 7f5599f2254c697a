-- uses: fact_trans
SELECT client_id, count(amount) AS total_transactions, avg(amount) AS avg_transaction_amount,
       avg(balance) AS avg_balance
FROM fact_trans
WHERE client_id IS NOT NULL
GROUP BY client_id
