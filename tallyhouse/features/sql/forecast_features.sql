-- uses: client_year_activity
WITH encoded AS (
  SELECT client_id, year, CASE WHEN year < 1998 THEN 'train' ELSE 'test' END AS split,
         trans_count, balance, client_age,
         CAST(dense_rank() OVER (ORDER BY frequency NULLS LAST) - 1 AS INT) AS frequency_encoded,
         CAST(dense_rank() OVER (ORDER BY region NULLS LAST) - 1 AS INT) AS region_encoded, trans_amount
  FROM client_year_activity
)
SELECT * FROM encoded WHERE year <= 1998
UNION ALL
SELECT * REPLACE (1999 AS year, 'future' AS split) FROM encoded WHERE year = 1998
