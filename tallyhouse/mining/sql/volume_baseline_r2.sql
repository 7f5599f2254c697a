-- uses: client_year_activity
SELECT later.year, count(*) AS client_count,
       CASE WHEN min(later.trans_amount) = max(later.trans_amount)
            THEN CAST(bool_and(later.trans_amount = earlier.trans_amount) AS DOUBLE)
            ELSE 1 - avg(pow(later.trans_amount - earlier.trans_amount, 2)) / var_pop(later.trans_amount)
       END AS r2_score
FROM client_year_activity later
JOIN client_year_activity earlier ON earlier.client_id = later.client_id AND earlier.year = later.year - 1
GROUP BY later.year
