WITH sizes(table_name, row_count) AS (
  SELECT 'bank_account', count(*) FROM bank_account
  UNION ALL SELECT 'bank_card', count(*) FROM bank_card
  UNION ALL SELECT 'bank_client', count(*) FROM bank_client
  UNION ALL SELECT 'bank_disp', count(*) FROM bank_disp
  UNION ALL SELECT 'bank_district', count(*) FROM bank_district
  UNION ALL SELECT 'bank_loan', count(*) FROM bank_loan
  UNION ALL SELECT 'bank_order', count(*) FROM bank_order
  UNION ALL SELECT 'bank_trans', count(*) FROM bank_trans
)
SELECT table_name, row_count, CAST(count(*) AS INT) AS column_count,
       string_agg(column_name, ',' ORDER BY ordinal_position) AS column_names
FROM sizes JOIN information_schema.columns USING (table_name)
GROUP BY table_name, row_count
