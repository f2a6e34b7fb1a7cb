-- uses: classified_yields
SELECT year,
    nullif(count(*) FILTER (yield_class = 'Low'), 0) AS n_low,
    nullif(count(*) FILTER (yield_class = 'Medium'), 0) AS n_medium,
    nullif(count(*) FILTER (yield_class = 'High'), 0) AS n_high
FROM classified_yields
GROUP BY year
