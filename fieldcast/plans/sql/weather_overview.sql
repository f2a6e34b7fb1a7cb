SELECT count(*) AS n_rows, count(DISTINCT location) AS n_locations,
    min(obs_time) AS first_time, max(obs_time) AS last_time,
    ((epoch_us(max(obs_time)) - epoch_us(min(obs_time))) // 86400000000)::INT AS span_days
FROM weather_obs
