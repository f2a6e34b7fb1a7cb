-- uses: training_values
SELECT column_name, count(*) AS n_rows, avg(value) AS mean_value,
    if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM training_values
WHERE split = 'train'
GROUP BY column_name
