-- uses: fact_trans, client_age, dim_district, valid_days
SELECT f.trans_id, f.account_id, f.client_id, f.card_id, f.amount, f.balance,
       f.date AS trans_date, d.date_full, d.year, f.district_id AS trans_district,
       a.date AS account_date, a.frequency, g.region, g.district_name, c.age AS client_age
FROM fact_trans f
JOIN client_age c ON c.client_id = f.client_id
JOIN bank_account a ON a.account_id = f.account_id
JOIN dim_district g ON g.district_id = f.district_id
JOIN valid_days d ON d.date = f.date
