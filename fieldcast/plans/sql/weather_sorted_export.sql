-- uses: readings
SELECT row_number() OVER (ORDER BY location NULLS LAST, obs_time NULLS LAST, row_id) - 1 AS sort_index,
    row_id, location, obs_time, station_id, tavg, tmin, tmax, prcp, wspd, pres
FROM readings
