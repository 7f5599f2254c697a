-- uses: account_keys
SELECT t.*, k.district_id, k.client_id, k.disp_id, k.card_id
FROM bank_trans t JOIN account_keys k ON k.account_id = t.account_id
