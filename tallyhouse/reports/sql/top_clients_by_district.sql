-- uses: dated_trans, dim_district
SELECT region, year,
       CAST(row_number() OVER (PARTITION BY region, year ORDER BY sum(money) DESC, client_id) AS INT) AS place,
       client_id, CAST(sum(money) AS DOUBLE) AS trans_amount, count(*) AS trans_count
FROM dated_trans JOIN dim_district USING (district_id)
WHERE region IS NOT NULL AND client_id IS NOT NULL AND amount IS NOT NULL
GROUP BY region, year, client_id
QUALIFY place <= 10
