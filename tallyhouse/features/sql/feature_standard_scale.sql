-- uses: forecast_features
WITH usable AS (SELECT * FROM forecast_features WHERE split <> 'future' AND balance IS NOT NULL),
past AS (SELECT * FROM usable WHERE split = 'train')
SELECT client_id, year, split,
       (trans_count - (SELECT avg(trans_count) FROM past))
       / (SELECT coalesce(nullif(stddev_pop(trans_count), 0), 1) FROM past) AS trans_count_z,
       (balance - (SELECT avg(balance) FROM past))
       / (SELECT coalesce(nullif(stddev_pop(balance), 0), 1) FROM past) AS balance_z,
       (client_age - (SELECT avg(client_age) FROM past))
       / (SELECT coalesce(nullif(stddev_pop(client_age), 0), 1) FROM past) AS client_age_z,
       (frequency_encoded - (SELECT avg(frequency_encoded) FROM past))
       / (SELECT coalesce(nullif(stddev_pop(frequency_encoded), 0), 1) FROM past) AS frequency_encoded_z,
       (region_encoded - (SELECT avg(region_encoded) FROM past))
       / (SELECT coalesce(nullif(stddev_pop(region_encoded), 0), 1) FROM past) AS region_encoded_z
FROM usable
WHERE EXISTS (SELECT 1 FROM past)
