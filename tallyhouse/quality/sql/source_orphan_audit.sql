WITH links(child_table, child_column) AS (
  VALUES ('bank_trans', 'account_id'), ('bank_loan', 'account_id'), ('bank_order', 'account_id'),
         ('bank_disp', 'account_id'), ('bank_disp', 'client_id'), ('bank_card', 'disp_id'),
         ('bank_account', 'district_id'), ('bank_client', 'district_id')
), children(child_table, child_column, value, parent) AS (
  SELECT 'bank_trans', 'account_id', c.account_id, p.account_id
  FROM bank_trans c LEFT JOIN bank_account p ON p.account_id = c.account_id
  UNION ALL SELECT 'bank_loan', 'account_id', c.account_id, p.account_id
  FROM bank_loan c LEFT JOIN bank_account p ON p.account_id = c.account_id
  UNION ALL SELECT 'bank_order', 'account_id', c.account_id, p.account_id
  FROM bank_order c LEFT JOIN bank_account p ON p.account_id = c.account_id
  UNION ALL SELECT 'bank_disp', 'account_id', c.account_id, p.account_id
  FROM bank_disp c LEFT JOIN bank_account p ON p.account_id = c.account_id
  UNION ALL SELECT 'bank_disp', 'client_id', c.client_id, p.client_id
  FROM bank_disp c LEFT JOIN bank_client p ON p.client_id = c.client_id
  UNION ALL SELECT 'bank_card', 'disp_id', c.disp_id, p.disp_id
  FROM bank_card c LEFT JOIN bank_disp p ON p.disp_id = c.disp_id
  UNION ALL SELECT 'bank_account', 'district_id', c.district_id, p.a1
  FROM bank_account c LEFT JOIN bank_district p ON p.a1 = c.district_id
  UNION ALL SELECT 'bank_client', 'district_id', c.district_id, p.a1
  FROM bank_client c LEFT JOIN bank_district p ON p.a1 = c.district_id
)
SELECT l.child_table, l.child_column, count(c.child_table) AS row_count,
       count(c.child_table) - count(value) AS null_rows, count(value) - count(parent) AS orphan_rows,
       count(DISTINCT value) - count(DISTINCT parent) AS orphan_keys
FROM links l LEFT JOIN children c ON c.child_table = l.child_table AND c.child_column = l.child_column
GROUP BY ALL
