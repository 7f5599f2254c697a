-- uses: fact_trans, valid_days
-- The transaction facts with a valid date; money is their amount as an exact decimal.
SELECT *, CAST(amount AS DECIMAL(18, 2)) AS money FROM fact_trans JOIN valid_days USING (date)
