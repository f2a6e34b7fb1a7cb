-- uses: records, top_crops_by_total
SELECT element, rank, item, year, count(value) AS n_values, coalesce(sum(value), 0) AS total_value,
    avg(value) AS mean_value
FROM records JOIN top_crops_by_total USING (element, item)
WHERE year IS NOT NULL
GROUP BY element, rank, item, year
