-- The valid account changes, one per account and time.
SELECT * FROM account_changes
WHERE account_id IS NOT NULL AND changed_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
