WITH scoped AS (
    SELECT 'all' AS scope, * FROM crop_records
    UNION ALL
    SELECT 'yield', * FROM crop_records WHERE element = 'Yield')
SELECT scope, flag, count(*) AS n_records, round_even(100 * count(*) / scope_records * 100, 0) / 100 AS pct,
    scope_records, scope_crops, first_year, last_year
FROM scoped
JOIN (
    SELECT scope, count(*) AS scope_records, count(DISTINCT item) AS scope_crops,
        min(year) AS first_year, max(year) AS last_year
    FROM scoped
    GROUP BY scope) USING (scope)
WHERE flag IS NOT NULL
GROUP BY scope, flag, scope_records, scope_crops, first_year, last_year
