-- uses: readings
SELECT location, count(*) AS n_rows, count(*) - count(obs_time) AS n_no_time,
    count(*) - count(tavg + tmin + tmax + prcp + wspd + pres) AS n_incomplete,
    count(obs_time) - count(DISTINCT obs_time) AS n_repeated,
    count(*) FILTER (latest_before > obs_time) AS n_late,
    min(obs_time::DATE) AS first_day, max(obs_time::DATE) AS last_day, count(DISTINCT obs_time::DATE) AS n_days,
    coalesce(last_day - first_day + 1 - n_days, 0) AS n_missing_days,
    greatest(max(obs_time::DATE - previous_time::DATE) - 1, 0) AS longest_gap_days
FROM (
    SELECT *, max(obs_time) OVER (PARTITION BY location ORDER BY row_id) AS latest_before,
        lag(obs_time) OVER (PARTITION BY location ORDER BY obs_time) AS previous_time
    FROM readings
    WHERE location IS NOT NULL)
GROUP BY location
