-- uses: yield_modelling_table
SELECT crop_category,
    count(*) FILTER (yield_class = 'Low') AS n_low,
    count(*) FILTER (yield_class = 'Medium') AS n_medium,
    count(*) FILTER (yield_class = 'High') AS n_high
FROM yield_modelling_table
GROUP BY crop_category
