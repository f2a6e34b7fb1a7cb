-- uses: zoned_readings, complete_rows, rain_training_set
SELECT location, count(*) AS n_raw,
    count(*) FILTER (fate = 'no_time') AS n_no_time, count(*) FILTER (fate = 'no_zone') AS n_no_zone,
    count(*) FILTER (fate = 'warm_up') AS n_warm_up, count(*) FILTER (fate = 'incomplete') AS n_incomplete,
    count(*) FILTER (fate = 'no_target') AS n_no_target, count(*) FILTER (fate = 'kept') AS n_kept
FROM (
    SELECT location,
        CASE WHEN obs_time IS NULL THEN 'no_time'
             WHEN zone IS NULL THEN 'no_zone'
             WHEN row_number() OVER (PARTITION BY location ORDER BY obs_time NULLS LAST, row_id) <= 30 THEN 'warm_up'
             WHEN row_id NOT IN (SELECT row_id FROM complete_rows) THEN 'incomplete'
             WHEN row_id NOT IN (SELECT row_id FROM rain_training_set) THEN 'no_target'
             ELSE 'kept' END AS fate
    FROM zoned_readings
    WHERE location IS NOT NULL)
GROUP BY location
