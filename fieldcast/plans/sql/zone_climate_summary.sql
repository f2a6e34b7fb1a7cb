-- uses: zoned_readings
SELECT zone, round_even(avg(tavg) * 100, 0) / 100 AS mean_tavg, round_even(avg(prcp) * 100, 0) / 100 AS mean_prcp,
    round_even(coalesce(sum(prcp), 0) * 100, 0) / 100 AS total_prcp, count(DISTINCT location) AS n_stations
FROM zoned_readings
WHERE zone IS NOT NULL
GROUP BY zone
