-- uses: series_features
SELECT location, arg_min(row_id, place) AS first_row_id, min(obs_time) AS start_time, max(obs_time) AS end_time,
    count(*) AS n_rows, max(place) = max(series_length) AS is_open,
    row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, min(place)) = 1 AS is_longest
FROM (
    SELECT *, row_number() OVER (PARTITION BY location ORDER BY obs_time, row_id) AS place,
        count(*) OVER (PARTITION BY location) AS series_length
    FROM series_features)
WHERE dry_spell_days > 0
GROUP BY location, place - dry_spell_days
