-- uses: dated_trans
SELECT year,
       CAST(coalesce(sum(money) FILTER (month = 1), 0) AS DOUBLE) AS m01,
       CAST(coalesce(sum(money) FILTER (month = 2), 0) AS DOUBLE) AS m02,
       CAST(coalesce(sum(money) FILTER (month = 3), 0) AS DOUBLE) AS m03,
       CAST(coalesce(sum(money) FILTER (month = 4), 0) AS DOUBLE) AS m04,
       CAST(coalesce(sum(money) FILTER (month = 5), 0) AS DOUBLE) AS m05,
       CAST(coalesce(sum(money) FILTER (month = 6), 0) AS DOUBLE) AS m06,
       CAST(coalesce(sum(money) FILTER (month = 7), 0) AS DOUBLE) AS m07,
       CAST(coalesce(sum(money) FILTER (month = 8), 0) AS DOUBLE) AS m08,
       CAST(coalesce(sum(money) FILTER (month = 9), 0) AS DOUBLE) AS m09,
       CAST(coalesce(sum(money) FILTER (month = 10), 0) AS DOUBLE) AS m10,
       CAST(coalesce(sum(money) FILTER (month = 11), 0) AS DOUBLE) AS m11,
       CAST(coalesce(sum(money) FILTER (month = 12), 0) AS DOUBLE) AS m12
FROM dated_trans
GROUP BY year
