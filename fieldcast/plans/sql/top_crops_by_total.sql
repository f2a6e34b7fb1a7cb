-- uses: records
SELECT element, (row_number() OVER (PARTITION BY element ORDER BY coalesce(sum(value), 0) DESC, item))::INT AS rank,
    item, coalesce(sum(value), 0) AS total_value
FROM records
WHERE element IN ('Area harvested', 'Yield') AND item IS NOT NULL
GROUP BY element, item
QUALIFY rank <= 5
