-- uses: fact_loan, client_age
SELECT f.loan_id, f.card_id, f.amount, f.duration, f.payments, c.age AS client_age,
       f.district_id AS loan_district, a.date AS account_date, f.status
FROM fact_loan f
JOIN client_age c ON c.client_id = f.client_id
JOIN bank_account a ON a.account_id = f.account_id
