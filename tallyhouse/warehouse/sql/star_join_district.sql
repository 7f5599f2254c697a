-- uses: fact_trans, fact_loan, valid_days, dim_district
SELECT fact, fact_id, date_full, year, quarter, month, district_id, region, district_name, amount
FROM (SELECT 'trans' AS fact, trans_id AS fact_id, date, district_id, amount FROM fact_trans
      UNION ALL
      SELECT 'loan', loan_id, date, district_id, CAST(amount AS DOUBLE) FROM fact_loan)
JOIN valid_days USING (date)
JOIN dim_district USING (district_id)
