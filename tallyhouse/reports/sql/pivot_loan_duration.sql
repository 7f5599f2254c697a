-- uses: dated_loans, dim_district
WITH kept AS (
  SELECT * FROM dated_loans JOIN dim_district USING (district_id)
  WHERE district_name IS NOT NULL AND duration IS NOT NULL
), grid AS (
  SELECT district_name, unnest((SELECT list(DISTINCT year) FROM kept)) AS year FROM kept GROUP BY district_name
)
SELECT district_name, year,
       coalesce(round_even(CAST(sum(duration) AS DOUBLE) / count(duration) * 100, 0) / 100, 0) AS avg_duration
FROM grid LEFT JOIN kept USING (district_name, year)
GROUP BY ALL
