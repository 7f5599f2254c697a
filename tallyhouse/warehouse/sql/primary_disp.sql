SELECT account_id, disp_id, client_id
FROM bank_disp
WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY disp_id) = 1
