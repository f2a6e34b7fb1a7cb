-- uses: yield_modelling_table
SELECT yield_class, count(*) AS n_rows,
    round_even(avg(area_harvested) * 100, 0) / 100 AS mean_area,
    round_even(avg(years_since_start) * 100, 0) / 100 AS mean_years_since_start,
    round_even(avg(yield_kg_ha) * 100, 0) / 100 AS mean_yield,
    round_even(avg(production) * 100, 0) / 100 AS mean_production
FROM yield_modelling_table
GROUP BY yield_class
