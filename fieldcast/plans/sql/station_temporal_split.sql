-- uses: rain_training_set
SELECT row_id, location, obs_time, ordinal,
    CASE WHEN ordinal <= n_train * 4 // 5 THEN 'train' WHEN ordinal <= n_train THEN 'validation' ELSE 'test' END AS split
FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY obs_time, row_id) AS ordinal,
        count(*) OVER (PARTITION BY location) * 4 // 5 AS n_train
    FROM rain_training_set)
