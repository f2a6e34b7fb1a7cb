-- uses: zoned_readings
SELECT DISTINCT location, obs_time::DATE AS obs_date, event, zone
FROM (SELECT *, prcp > 50 AS heavy_rain, tmax > 35 AS heat_stress, tmin < 10 AS cold_stress FROM zoned_readings)
UNPIVOT (raised FOR event IN (heavy_rain, heat_stress, cold_stress))
WHERE raised AND location IS NOT NULL AND obs_time IS NOT NULL
