-- uses: fact_trans
SELECT * FROM fact_trans ORDER BY trans_id, card_id LIMIT 5
