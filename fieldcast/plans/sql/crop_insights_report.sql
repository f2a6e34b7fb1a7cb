-- uses: records, latest_areas
WITH leaders AS (
    SELECT item, sum(value) AS area FROM latest_areas WHERE item IS NOT NULL GROUP BY item ORDER BY area DESC, item LIMIT 5)
SELECT count(*) AS n_records, count(DISTINCT item) AS n_crops, min(year) AS first_year, max(year) AS last_year,
    coalesce(string_agg(DISTINCT element, ', ' ORDER BY element), '') AS elements,
    12 * count(*) - count(domain_code) - count(area_code) - count(element_code) - count(element) - count(item)
        - count(year_code) - count(year) - count(unit) - count(value) - count(flag) - count(flag_description)
        - count(note) AS missing_cells,
    100 * missing_cells / nullif(12 * n_records, 0) AS missing_pct,
    100 * count(*) FILTER (flag = 'A') / nullif(n_records, 0) AS official_pct,
    min(value) FILTER (element = 'Area harvested') AS area_min,
    max(value) FILTER (element = 'Area harvested') AS area_max,
    avg(value) FILTER (element = 'Area harvested') AS area_mean,
    min(value) FILTER (element = 'Yield') AS yield_min,
    max(value) FILTER (element = 'Yield') AS yield_max,
    avg(value) FILTER (element = 'Yield') AS yield_mean,
    (SELECT coalesce(list(item ORDER BY area DESC, item), []) FROM leaders) AS top_crops,
    (SELECT coalesce(list(area ORDER BY area DESC, item), []) FROM leaders) AS top_areas
FROM records
