-- uses: crop_pivot
SELECT *, CASE WHEN yield_kg_ha < low_cut THEN 'Low' WHEN yield_kg_ha < high_cut THEN 'Medium' ELSE 'High' END AS yield_class
FROM (
    SELECT *, (SELECT quantile_cont(yield_kg_ha, 0.33) FROM crop_pivot) AS low_cut,
        (SELECT quantile_cont(yield_kg_ha, 0.67) FROM crop_pivot) AS high_cut
    FROM crop_pivot
    WHERE yield_kg_ha IS NOT NULL)
