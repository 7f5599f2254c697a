-- uses: fact_trans_merge, valid_days, dim_district
SELECT region, year, count(*) AS trans_count,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS amount
FROM fact_trans_merge JOIN valid_days USING (date) JOIN dim_district USING (district_id)
WHERE region IS NOT NULL
GROUP BY ALL
