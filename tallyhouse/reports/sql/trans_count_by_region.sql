-- uses: fact_trans, dim_district
SELECT region, count(*) AS trans_count, count(*) / sum(count(*)) OVER () AS trans_share,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS count_rank
FROM fact_trans JOIN dim_district USING (district_id)
WHERE region IS NOT NULL
GROUP BY region
