-- uses: latest_areas
SELECT area_code, (row_number() OVER (PARTITION BY area_code ORDER BY value DESC, row_id))::INT AS rank,
    row_id, item, year, value AS area_harvested
FROM latest_areas
QUALIFY rank <= 15
