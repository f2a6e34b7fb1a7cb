-- uses: readings, seasons
SELECT coalesce(season, 'Inter_Season') AS season, count(*) AS n_records,
    round_even(avg(prcp) * 100, 0) / 100 AS mean_prcp, round_even(stddev_samp(prcp) * 100, 0) / 100 AS std_prcp,
    round_even(min(prcp) * 100, 0) / 100 AS min_prcp, round_even(max(prcp) * 100, 0) / 100 AS max_prcp
FROM readings LEFT JOIN seasons ON seasons.month = month(obs_time)
GROUP BY 1
