-- uses: rain_training_set
SELECT zone, season, horizon,
    count(*) AS n_rows, sqrt(avg((predicted - actual) ^ 2)) AS rmse, avg(abs(predicted - actual)) AS mae,
    if(min(actual) < max(actual), 1 - avg((predicted - actual) ^ 2) / var_pop(actual), NULL) AS r2
FROM (
    SELECT zone, season, prcp AS predicted, unnest([1, 3, 7]) AS horizon,
        unnest([target_prcp_1d, target_prcp_3d, target_prcp_7d]) AS actual
    FROM rain_training_set)
GROUP BY zone, season, horizon
