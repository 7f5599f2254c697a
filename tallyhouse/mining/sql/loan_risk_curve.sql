-- uses: pre_loan_activity
WITH loans AS (
  SELECT min_balance AS score, status IN ('B', 'D') AS troubled
  FROM pre_loan_activity WHERE status IN ('A', 'B', 'C', 'D') AND min_balance IS NOT NULL
)
SELECT threshold, count(*) AS flagged, count(*) FILTER (troubled) AS troubled_flagged,
       troubled_flagged / flagged AS "precision",
       troubled_flagged / (SELECT nullif(count(*), 0) FROM loans WHERE troubled) AS recall,
       (flagged - troubled_flagged) / (SELECT nullif(count(*), 0) FROM loans WHERE NOT troubled)
         AS false_positive_rate,
       (SELECT avg((1 + sign(sound.score - bad.score)) / 2)
        FROM loans bad, loans sound WHERE bad.troubled AND NOT sound.troubled) AS roc_auc
FROM (SELECT DISTINCT score AS threshold FROM loans) JOIN loans ON score <= threshold
GROUP BY threshold
