-- uses: complete_rows
SELECT *, if(row_number() OVER (ORDER BY obs_time, row_id) <= count(*) OVER () * 4 // 5, 'train', 'test') AS split
FROM (
    SELECT row_id, location, obs_time, zone, season,
        * EXCLUDE (row_id, location, obs_time, zone, season, station_id, year, month, day_of_year, quarter, week_of_year),
        lead(prcp, 1) OVER w AS target_prcp_1d, lead(prcp, 3) OVER w AS target_prcp_3d,
        lead(prcp, 7) OVER w AS target_prcp_7d
    FROM complete_rows
    WINDOW w AS (PARTITION BY location ORDER BY obs_time, row_id))
WHERE target_prcp_7d IS NOT NULL
