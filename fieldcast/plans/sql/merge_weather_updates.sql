-- uses: series_rows, stream_weather_upsert
SELECT location, obs_time, station_id, tavg, tmin, tmax, prcp, wspd, pres,
    CASE WHEN update_id IS NULL THEN 'kept' WHEN count(row_id) OVER same_key > 0 THEN 'updated' ELSE 'inserted' END AS status
FROM (FROM series_rows UNION ALL BY NAME FROM stream_weather_upsert)
WINDOW same_key AS (PARTITION BY location, obs_time)
QUALIFY row_number() OVER (same_key ORDER BY row_id DESC NULLS FIRST) = 1
