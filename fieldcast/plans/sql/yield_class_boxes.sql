-- uses: yield_modelling_table
WITH stacked AS (FROM yield_modelling_table UNPIVOT (value FOR measure IN (yield_kg_ha, area_harvested, production)))
SELECT yield_class, measure, count(*) AS n_values, q1, median, q3,
    least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM stacked
JOIN (
    SELECT yield_class, measure, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3
    FROM stacked
    GROUP BY yield_class, measure) USING (yield_class, measure)
WHERE value IS NOT NULL
GROUP BY yield_class, measure, q1, median, q3
