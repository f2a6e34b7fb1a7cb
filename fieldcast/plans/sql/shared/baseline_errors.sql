-- uses: rain_training_set
SELECT model, split,
    count(*) AS n_rows, sqrt(avg((predicted - actual) ^ 2)) AS rmse, avg(abs(predicted - actual)) AS mae,
    if(min(actual) < max(actual), 1 - avg((predicted - actual) ^ 2) / var_pop(actual), NULL) AS r2
FROM (
    SELECT split, target_prcp_1d AS actual, prcp AS persistence, prcp_rolling_mean_7d AS rolling_mean,
        avg(target_prcp_1d) FILTER (split = 'train') OVER () AS train_mean
    FROM rain_training_set
    QUALIFY train_mean IS NOT NULL)
UNPIVOT (predicted FOR model IN (persistence, rolling_mean, train_mean))
GROUP BY model, split
