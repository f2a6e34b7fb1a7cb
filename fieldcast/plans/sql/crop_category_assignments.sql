-- uses: yield_modelling_table
SELECT item, crop_category, count(*) AS n_rows, (sum(count(*)) OVER (PARTITION BY crop_category))::BIGINT AS category_rows
FROM yield_modelling_table
GROUP BY item, crop_category
