-- uses: yield_modelling_table
WITH totals AS (
    SELECT crop_category, year, count(*) AS n_rows, sum(area_harvested) AS total_area,
        sum(production) AS total_production, 1000 * sum(production) / sum(area_harvested) AS weighted_yield
    FROM yield_modelling_table WHERE area_harvested > 0 GROUP BY ALL
)
SELECT a.*, 100 * (a.total_production - b.total_production) / nullif(b.total_production, 0) AS production_change_pct,
    CASE WHEN count(*) OVER category > 1 THEN regr_slope(a.weighted_yield, a.year) OVER category END AS yield_slope
FROM totals a LEFT JOIN totals b ON a.crop_category = b.crop_category AND a.year = b.year + 1
WINDOW category AS (PARTITION BY a.crop_category)
