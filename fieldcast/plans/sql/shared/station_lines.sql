SELECT file_name, fields, try_cast(fields[1] AS TIMESTAMP) AS obs_time,
    CASE WHEN line_no = 1 OR line = '' THEN 'skipped'
         WHEN len(fields) <> 9 THEN 'field_count'
         WHEN fields[1] IS NOT NULL
             AND coalesce(fields[1] NOT IN (strftime(obs_time, '%Y-%m-%d'), strftime(obs_time, '%Y-%m-%d %H:%M:%S')), true)
             THEN 'bad_time'
         WHEN len([x FOR x IN fields[4:9] IF NOT (regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND coalesce(isfinite(try_cast(x AS DOUBLE)), x IS NULL))]) > 0 THEN 'bad_number'
         ELSE 'loaded' END AS outcome
FROM (
    SELECT *, [if(x IN ('', 'NaN', 'NA', 'N/A', 'null'), NULL, x) FOR x IN unquoted] AS fields
    FROM (
        SELECT *, [if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS unquoted
        FROM weather_csv_lines))
