-- uses: rain_training_set, scaled_values
SELECT split, count(*) AS n_rows, count(DISTINCT location) AS n_locations,
    min(obs_time) AS first_time, max(obs_time) AS last_time, scaled_min, scaled_max,
    (SELECT count(*) FILTER (split = 'train') / count(*) FILTER (split = 'test') FROM rain_training_set) AS train_test_ratio
FROM rain_training_set
LEFT JOIN (SELECT split, min(scaled) AS scaled_min, max(scaled) AS scaled_max FROM scaled_values GROUP BY split) USING (split)
GROUP BY split, scaled_min, scaled_max
