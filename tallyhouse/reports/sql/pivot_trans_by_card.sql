-- uses: star_join_card
WITH kept AS (SELECT * FROM star_join_card WHERE card_type IS NOT NULL),
grid AS (SELECT card_type, unnest((SELECT list(DISTINCT year) FROM kept)) AS year FROM kept GROUP BY card_type)
SELECT card_type, year, CAST(coalesce(sum(CAST(amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS amount
FROM grid LEFT JOIN kept USING (card_type, year)
GROUP BY ALL
