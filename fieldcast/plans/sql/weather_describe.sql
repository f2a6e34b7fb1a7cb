-- uses: readings
SELECT measure,
    count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM unnest(['tavg', 'tmin', 'tmax', 'prcp', 'wspd', 'pres']) AS measures(measure)
LEFT JOIN (FROM readings UNPIVOT (value FOR measure IN (tavg, tmin, tmax, prcp, wspd, pres))) USING (measure)
GROUP BY measure
