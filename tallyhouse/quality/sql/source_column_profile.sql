WITH cells AS (
  SELECT 'bank_account' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bank_account)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'bank_card' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bank_card)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'bank_client' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bank_client)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'bank_disp' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bank_disp)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'bank_district' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bank_district)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'bank_loan' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bank_loan)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'bank_order' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bank_order)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
  UNION ALL
  SELECT 'bank_trans' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM bank_trans)
  UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), counted AS (
  SELECT table_name, column_name, count(*) AS n, count(text) AS filled, count(DISTINCT text) AS kinds
  FROM cells GROUP BY ALL
)
SELECT table_name, column_name, CAST(ordinal_position AS INT) AS column_position,
       coalesce(n, 0) AS row_count, coalesce(n - filled, 0) AS null_count,
       coalesce(kinds, 0) AS distinct_count
FROM information_schema.columns LEFT JOIN counted USING (table_name, column_name)
WHERE starts_with(table_name, 'bank_')
