-- uses: loan_features, reliability_features, client_features, forecast_features
WITH labelled(task, n, classes) AS (
  SELECT 'task_loan_classification', count(*), count(DISTINCT status)
  FROM loan_features
  WHERE amount IS NOT NULL AND duration IS NOT NULL AND payments IS NOT NULL
    AND loan_district IS NOT NULL AND account_date IS NOT NULL AND status IS NOT NULL
  UNION ALL
  SELECT 'task_credit_dependency', count(*), count(DISTINCT loan_status) FROM reliability_features
), periods AS (
  SELECT count(*) FILTER (split = 'train') AS past, count(*) FILTER (split = 'test') AS present
  FROM forecast_features WHERE balance IS NOT NULL
)
SELECT task, n AS row_count, classes AS class_count, n - (3 * n + 9) // 10 AS train_rows,
       (3 * n + 9) // 10 AS test_rows, classes >= 2 AS ready
FROM labelled
UNION ALL
SELECT 'task_client_clustering', count(*), NULL, NULL, NULL, count(*) > 0 FROM client_features
UNION ALL
SELECT 'task_volume_forecast', past + present, NULL, past, present, past > 0 AND present > 0 FROM periods
