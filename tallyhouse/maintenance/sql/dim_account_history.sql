-- uses: effective_account_changes
WITH entries AS (
  SELECT account_id, district_id, frequency, CAST(NULL AS TIMESTAMP) AS valid_from FROM bank_account
  UNION ALL
  SELECT account_id, district_id, frequency, changed_at FROM effective_account_changes
), versions AS (
  SELECT * FROM entries
  WINDOW logged AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
  QUALIFY row_number() OVER logged = 1
       OR district_id IS DISTINCT FROM lag(district_id) OVER logged
       OR frequency IS DISTINCT FROM lag(frequency) OVER logged
)
SELECT account_id, CAST(row_number() OVER in_time AS INT) AS version, district_id, frequency, valid_from,
       lead(valid_from) OVER in_time AS valid_to
FROM versions
WINDOW in_time AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
