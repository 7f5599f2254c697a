-- uses: fact_trans, fact_loan
SELECT client_id, card_id
FROM (SELECT client_id, card_id FROM fact_trans UNION SELECT client_id, card_id FROM fact_loan)
WHERE client_id IS NOT NULL AND card_id IS NOT NULL
