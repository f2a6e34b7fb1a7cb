-- uses: station_zone_lookup, seasons
SELECT row_id, location, obs_time, zone,
    year(obs_time)::INT AS year, month(obs_time)::INT AS month, dayofyear(obs_time)::INT AS day_of_year,
    quarter(obs_time)::INT AS quarter, weekofyear(obs_time)::INT AS week_of_year,
    coalesce(season, 'Inter_Season') AS season
FROM weather_obs
LEFT JOIN station_zone_lookup USING (location)
LEFT JOIN seasons ON seasons.month = month(obs_time)
