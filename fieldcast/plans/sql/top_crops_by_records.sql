SELECT (row_number() OVER (ORDER BY count(*) DESC, item))::INT AS rank, item, count(*) AS n_records
FROM crop_records
WHERE item IS NOT NULL
GROUP BY item
QUALIFY rank <= 10
