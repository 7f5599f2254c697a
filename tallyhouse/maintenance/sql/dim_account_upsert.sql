WITH winners AS (
  SELECT account_id, district_id, frequency, date, change_id AS last_change_id
  FROM account_changes
  WHERE account_id IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM bank_account ANTI JOIN winners USING (account_id)
