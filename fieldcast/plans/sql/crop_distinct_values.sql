SELECT column_name, value_text, count(*) AS n_records
FROM (
    SELECT unnest(['year_code', 'year', 'element', 'unit']) AS column_name,
        unnest([year_code::VARCHAR, year::VARCHAR, element, unit]) AS value_text
    FROM crop_records)
GROUP BY column_name, value_text
