-- The postings after each one's latest valid change; untouched ones keep their repeats.
WITH winners AS (
  SELECT * FROM trans_changes
  WHERE op IN ('I', 'U', 'D') AND trans_id IS NOT NULL AND changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, CAST(NULL AS BIGINT) AS last_change_id FROM bank_trans ANTI JOIN winners USING (trans_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, op), change_id FROM winners WHERE op <> 'D'
