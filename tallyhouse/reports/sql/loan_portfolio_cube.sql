-- uses: dated_loans, dim_district
SELECT CAST(grouping(year, district_name, status) AS INT) AS level_mask, year, district_name, status,
       count(*) AS loan_count, CAST(coalesce(sum(amount), 0) AS BIGINT) AS loan_amount,
       avg(duration) AS avg_duration, avg(payments) AS avg_payments
FROM dated_loans JOIN dim_district USING (district_id)
GROUP BY CUBE (year, district_name, status)
HAVING count(*) > 0
