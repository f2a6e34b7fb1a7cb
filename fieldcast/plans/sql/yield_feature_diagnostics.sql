-- uses: yield_modelling_table
SELECT count(*) AS n_rows, count(area_harvested) AS n_with_area,
    if(count(DISTINCT year) > 1, corr(year, years_since_start), NULL) AS year_correlation,
    CASE WHEN count(area_harvested) >= 3
         THEN if(count(DISTINCT area_harvested) = 1, 0, skewness(area_harvested)) END AS area_skewness,
    CASE WHEN count(log_area) >= 3
         THEN if(count(DISTINCT log_area) = 1, 0, skewness(log_area)) END AS log_area_skewness
FROM yield_modelling_table
