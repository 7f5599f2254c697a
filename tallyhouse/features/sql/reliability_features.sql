-- uses: client_age, client_trans_stats, client_loan_stats
SELECT client_id, age, coalesce(total_transactions, 0) AS total_transactions,
       coalesce(avg_balance, 0) AS avg_balance, coalesce(has_loan, 0) AS has_loan,
       coalesce(loan_status, 0) AS loan_status
FROM client_age
LEFT JOIN client_trans_stats USING (client_id)
LEFT JOIN client_loan_stats USING (client_id)
