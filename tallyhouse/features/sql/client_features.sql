-- uses: client_age, client_trans_stats, client_loan_stats, client_card_pairs
SELECT client_id, age, coalesce(total_transactions, 0) AS total_transactions,
       coalesce(avg_transaction_amount, 0) AS avg_transaction_amount,
       coalesce(avg_balance, 0) AS avg_balance, coalesce(has_loan, 0) AS has_loan,
       coalesce(avg_loan_amount, 0) AS avg_loan_amount,
       CAST(client_id IN (SELECT client_id FROM client_card_pairs) AS INT) AS has_card
FROM client_age
LEFT JOIN client_trans_stats USING (client_id)
LEFT JOIN client_loan_stats USING (client_id)
