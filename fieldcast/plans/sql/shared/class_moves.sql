-- uses: classified_yields
SELECT later.yield_class AS actual_class, earlier.yield_class AS predicted_class
FROM classified_yields AS later
JOIN classified_yields AS earlier
    ON earlier.area_code = later.area_code AND earlier.item = later.item AND earlier.year = later.year - 1
