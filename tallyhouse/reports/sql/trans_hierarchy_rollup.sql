-- uses: dated_trans, dim_district
SELECT CAST(2 - grouping(district_name) - grouping(region) AS INT) AS geo_level,
       CAST(3 - grouping(year) - grouping(quarter) - grouping(month) AS INT) AS time_level,
       district_name, region, year, quarter, month, count(*) AS trans_count,
       CAST(coalesce(sum(money), 0) AS DOUBLE) AS trans_amount
FROM dated_trans JOIN dim_district USING (district_id)
GROUP BY ROLLUP (district_name, region), ROLLUP (year, quarter, month)
HAVING count(*) > 0
