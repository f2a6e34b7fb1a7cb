-- uses: crop_pivot, readings
WITH station_years AS (
    SELECT location, year(obs_time) AS year, avg(prcp) FILTER (month(obs_time) BETWEEN 3 AND 5) AS long_rains,
        avg(prcp) FILTER (month(obs_time) >= 10) AS short_rains, avg(tavg) AS warmth
    FROM readings
    GROUP BY ALL)
SELECT crop_pivot.*, count(location) AS n_stations, avg(long_rains) AS long_rains_prcp,
    avg(short_rains) AS short_rains_prcp, avg(warmth) AS mean_tavg
FROM crop_pivot
LEFT JOIN (FROM (SELECT DISTINCT * FROM area_stations) JOIN station_years USING (location)) USING (area_code, year)
WHERE yield_kg_ha IS NOT NULL
GROUP BY ALL
