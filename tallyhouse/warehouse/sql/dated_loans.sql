-- uses: fact_loan, valid_days
SELECT * FROM fact_loan JOIN valid_days USING (date)
