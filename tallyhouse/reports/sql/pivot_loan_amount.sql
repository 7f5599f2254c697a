-- uses: dated_loans, dim_district
WITH kept AS (SELECT * FROM dated_loans JOIN dim_district USING (district_id) WHERE region IS NOT NULL),
grid AS (SELECT region, unnest((SELECT list(DISTINCT year) FROM kept)) AS year FROM kept GROUP BY region)
SELECT region, year, CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
FROM grid LEFT JOIN kept USING (region, year)
GROUP BY ALL
