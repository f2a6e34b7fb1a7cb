-- uses: crop_pivot
SELECT count(*) AS n_pairs, nullif(corr(ln(1 + area_harvested), ln(1 + yield_kg_ha)), 'NaN'::DOUBLE) AS correlation
FROM crop_pivot
WHERE area_harvested > -1 AND yield_kg_ha > -1
