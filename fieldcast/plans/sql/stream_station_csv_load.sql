-- uses: station_lines
SELECT file_name, count(*) AS n_lines,
    count(*) FILTER (outcome = 'skipped') AS n_skipped, count(*) FILTER (outcome = 'loaded') AS n_loaded,
    count(*) FILTER (outcome = 'field_count') AS n_field_count, count(*) FILTER (outcome = 'bad_time') AS n_bad_time,
    count(*) FILTER (outcome = 'bad_number') AS n_bad_number,
    min(obs_time) FILTER (outcome = 'loaded') AS first_time, max(obs_time) FILTER (outcome = 'loaded') AS last_time
FROM station_lines
GROUP BY file_name
