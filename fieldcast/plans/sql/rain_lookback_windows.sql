-- uses: rain_training_set
SELECT row_id, location, obs_time, split,
    list([tavg, tmin, tmax, prcp, wspd, pres]) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS lookback,
    target_prcp_1d
FROM rain_training_set
WINDOW w AS (PARTITION BY location, split ORDER BY obs_time, row_id)
QUALIFY row_number() OVER w > 30
