SELECT (row_number() OVER (ORDER BY count(*) DESC, location))::INT AS rank, location, count(*) AS n_records
FROM weather_obs
WHERE location IS NOT NULL
GROUP BY location
QUALIFY rank <= 10
