-- uses: client_features, reliability_features
WITH names(feature) AS (
  VALUES ('age'), ('total_transactions'), ('avg_transaction_amount'), ('avg_balance'),
         ('has_loan'), ('avg_loan_amount'), ('has_card'), ('loan_status')
), cells AS (
  UNPIVOT (SELECT c.*, r.loan_status FROM client_features c JOIN reliability_features r USING (client_id))
  ON COLUMNS(* EXCLUDE client_id) INTO NAME feature VALUE value
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(x.value) AS client_count,
       CASE WHEN min(x.value) < max(x.value) AND min(y.value) < max(y.value)
            THEN corr(x.value, y.value) END AS correlation
FROM names a
JOIN names b ON a.feature < b.feature
LEFT JOIN cells x ON x.feature = a.feature
LEFT JOIN cells y ON y.feature = b.feature AND y.client_id = x.client_id
GROUP BY ALL
