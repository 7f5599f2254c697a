-- uses: fact_trans, valid_days
SELECT year AS fact_year, count(*) AS row_count, count(DISTINCT trans_id) AS trans_ids,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS amount
FROM fact_trans LEFT JOIN valid_days USING (date)
GROUP BY ALL
