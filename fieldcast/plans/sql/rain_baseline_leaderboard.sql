-- uses: baseline_errors
SELECT *, row_number() OVER (PARTITION BY split ORDER BY rmse, model) = 1 AS best_rmse,
    r2 IS NOT NULL AND row_number() OVER (PARTITION BY split ORDER BY r2 DESC NULLS LAST, model) = 1 AS best_r2
FROM baseline_errors
