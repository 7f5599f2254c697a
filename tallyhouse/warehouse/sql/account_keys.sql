-- uses: primary_disp
SELECT a.account_id, a.district_id, p.client_id, p.disp_id, c.card_id
FROM bank_account a
JOIN primary_disp p ON p.account_id = a.account_id
LEFT JOIN bank_card c ON c.disp_id = p.disp_id
