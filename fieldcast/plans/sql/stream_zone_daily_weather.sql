-- uses: zoned_readings
SELECT zone, obs_time::DATE AS obs_date, count(*) AS n_rows, avg(tavg) AS mean_tavg, avg(prcp) AS mean_prcp,
    max(prcp) AS max_prcp, coalesce(sum(prcp), 0) AS total_prcp, count(*) FILTER (prcp > 50) AS n_heavy_rain
FROM zoned_readings
WHERE zone IS NOT NULL AND obs_time IS NOT NULL
GROUP BY zone, obs_date
