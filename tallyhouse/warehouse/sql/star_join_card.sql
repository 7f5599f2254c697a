-- uses: fact_trans, valid_days
SELECT f.trans_id, f.disp_id, c.card_id, c.type AS card_type, d.date_full, d.year, f.amount
FROM fact_trans f
JOIN valid_days d ON d.date = f.date
JOIN bank_card c ON c.disp_id = f.disp_id
