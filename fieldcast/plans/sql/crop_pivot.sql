-- uses: records
SELECT area_code, item, year,
    first(value ORDER BY row_id) FILTER (element = 'Area harvested') AS area_harvested,
    first(value ORDER BY row_id) FILTER (element = 'Yield') AS yield_kg_ha
FROM records
WHERE item IS NOT NULL AND year IS NOT NULL AND value IS NOT NULL AND element IN ('Area harvested', 'Yield')
GROUP BY area_code, item, year
