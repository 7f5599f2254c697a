-- uses: fact_trans
SELECT coalesce(type, 'Undefined') AS type, coalesce(operation, 'Undefined') AS operation,
       count(*) AS trans_count,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS trans_amount
FROM fact_trans
GROUP BY ALL
