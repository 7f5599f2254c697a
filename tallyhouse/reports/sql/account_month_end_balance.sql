-- uses: valid_days
WITH active AS (
  SELECT account_id, CAST(date_trunc('month', date_full) AS DATE) AS month_start, count(*) AS postings,
         last(balance ORDER BY date_full, trans_id) AS closing_balance
  FROM (SELECT DISTINCT * FROM bank_trans) JOIN valid_days USING (date)
  WHERE account_id IS NOT NULL AND balance IS NOT NULL
  GROUP BY ALL
), months AS (
  SELECT account_id,
         CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start
  FROM active GROUP BY account_id
)
SELECT m.account_id, m.month_start,
       CASE WHEN a.month_start = m.month_start THEN postings ELSE 0 END AS trans_count, closing_balance
FROM months m ASOF JOIN active a ON a.account_id = m.account_id AND a.month_start <= m.month_start
