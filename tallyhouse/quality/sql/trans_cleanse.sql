-- uses: valid_days
SELECT DISTINCT trans_id, account_id, date_full, upper(nullif(trim(type, ' '), '')) AS type,
       upper(nullif(trim(operation, ' '), '')) AS operation, amount, balance,
       nullif(trim(k_symbol, ' '), '') AS k_symbol
FROM bank_trans JOIN valid_days USING (date)
WHERE amount IS NOT NULL AND account_id IN (SELECT account_id FROM bank_account)
