-- uses: climate_yield_table
SELECT item, count(*) AS n_pairs,
    if(count(*) >= 3 AND max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9, corr(x, y), NULL) AS correlation
FROM (
    SELECT item, long_rains_prcp AS x, ln(1 + yield_kg_ha) AS y
    FROM climate_yield_table
    WHERE long_rains_prcp IS NOT NULL AND yield_kg_ha > -1)
GROUP BY item
