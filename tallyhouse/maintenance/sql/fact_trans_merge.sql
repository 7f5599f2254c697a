-- uses: corrected_postings, account_keys
SELECT t.* EXCLUDE (last_change_id), k.district_id, k.client_id, k.disp_id, k.card_id
FROM corrected_postings t JOIN account_keys k ON k.account_id = t.account_id
