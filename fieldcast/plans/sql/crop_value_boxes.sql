-- uses: records
SELECT element, count(*) AS n_values, q1, median, q3,
    least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM records
JOIN (
    SELECT element, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3
    FROM records
    GROUP BY element) USING (element)
WHERE value IS NOT NULL
GROUP BY element, q1, median, q3
