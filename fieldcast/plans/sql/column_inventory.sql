-- uses: readings, records
SELECT table_name, column_name, list_position(names, column_name)::INT AS ordinal,
    CASE WHEN column_name = 'obs_time' THEN 'timestamp_ntz'
         WHEN column_name = 'area_code' THEN 'bigint'
         WHEN column_name IN ('year_code', 'year') THEN 'int'
         WHEN column_name IN ('tavg', 'tmin', 'tmax', 'prcp', 'wspd', 'pres', 'value') THEN 'double'
         ELSE 'string' END AS data_type,
    n_rows, n_rows - n_present AS n_missing, 100 * (n_rows - n_present) / nullif(n_rows, 0) AS missing_pct
FROM (
    SELECT 'weather_obs' AS table_name, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (row_id))),
        ['obs_time', 'location', 'station_id', 'tavg', 'tmin', 'tmax', 'prcp', 'wspd', 'pres'] AS names
    FROM readings
    UNION ALL BY NAME
    SELECT 'crop_records' AS table_name, count(*) AS n_rows, count(COLUMNS(* EXCLUDE (row_id))),
        ['domain_code', 'area_code', 'element_code', 'element', 'item', 'year_code', 'year', 'unit', 'value',
         'flag', 'flag_description', 'note'] AS names
    FROM records)
UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows, names))))
