-- uses: rain_training_set
SELECT row_id, split, column_name, value
FROM (SELECT * EXCLUDE (location, obs_time, zone, season, target_prcp_3d, target_prcp_7d) FROM rain_training_set)
UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, split))))
