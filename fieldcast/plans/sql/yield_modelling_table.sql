-- uses: classified_yields
SELECT area_code, item, year, area_harvested, yield_kg_ha, area_harvested * yield_kg_ha / 1000 AS production,
    CASE WHEN area_harvested > -1 THEN ln(1 + area_harvested) END AS log_area,
    year - min(year) OVER () AS years_since_start,
    CASE WHEN regexp_matches(lower(item), 'apples|apricots|avocados|bananas|coconuts|mangoes|oranges') THEN 'Fruits'
         WHEN regexp_matches(lower(item), 'barley|maize|millet|rice|sorghum|wheat') THEN 'Cereals'
         WHEN regexp_matches(lower(item), 'beans|lentils|peas') THEN 'Legumes'
         WHEN regexp_matches(lower(item), 'cassava|potatoes|yams') THEN 'RootTubers'
         WHEN regexp_matches(lower(item), 'cabbages|carrots|cucumbers|onions|peppers|tomatoes') THEN 'Vegetables'
         ELSE 'Other' END AS crop_category,
    yield_class
FROM classified_yields
