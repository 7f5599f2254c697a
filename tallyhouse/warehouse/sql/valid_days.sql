-- Every day that a date key can name.
SELECT CAST(strftime(d, '%y%m%d') AS BIGINT) AS date, CAST(d AS DATE) AS date_full,
       CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
       CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day
FROM generate_series(TIMESTAMP '1969-01-01', TIMESTAMP '2068-12-31', INTERVAL 1 DAY) AS days(d)
