-- uses: series_features, weather_zone_calendar
SELECT row_id, f.location, f.obs_time, station_id, tavg, tmin, tmax, prcp, wspd, pres,
    c.* EXCLUDE (row_id, location, obs_time),
    f.* EXCLUDE (row_id, location, obs_time, station_id, tavg, tmin, tmax, prcp, wspd, pres)
FROM series_features AS f JOIN weather_zone_calendar AS c USING (row_id)
