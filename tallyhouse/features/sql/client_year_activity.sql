-- uses: trans_enriched
SELECT client_id, year, CAST(coalesce(sum(CAST(amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS trans_amount,
       count(*) AS trans_count, avg(balance) AS balance,
       last(frequency ORDER BY date_full, trans_id) FILTER (frequency IS NOT NULL) AS frequency,
       first(region ORDER BY date_full, trans_id) FILTER (region IS NOT NULL) AS region, client_age
FROM trans_enriched
GROUP BY client_id, year, client_age
