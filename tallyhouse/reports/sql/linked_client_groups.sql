WITH RECURSIVE rights AS (
  SELECT DISTINCT client_id, account_id FROM bank_disp WHERE client_id IS NOT NULL AND account_id IS NOT NULL
), reached(client_id, origin) AS (
  SELECT client_id, client_id FROM rights
  UNION
  SELECT other.client_id, origin
  FROM reached JOIN rights own USING (client_id) JOIN rights other ON other.account_id = own.account_id
  WHERE origin < other.client_id
), members AS (
  SELECT client_id, min(origin) AS group_id FROM reached GROUP BY client_id
), holdings AS (
  SELECT group_id, count(DISTINCT account_id) AS account_count,
         CAST(coalesce(sum(amount), 0) AS BIGINT) AS loan_amount
  FROM (SELECT DISTINCT group_id, account_id FROM members JOIN rights USING (client_id))
  LEFT JOIN bank_loan USING (account_id)
  GROUP BY group_id
)
SELECT client_id, group_id, count(*) OVER (PARTITION BY group_id) AS client_count, account_count, loan_amount
FROM members JOIN holdings USING (group_id)
