-- uses: account_keys
SELECT l.*, k.district_id, k.client_id, k.disp_id, k.card_id
FROM bank_loan l JOIN account_keys k ON k.account_id = l.account_id
