-- uses: rain_training_set, scaled_values
SELECT row_id, location, obs_time, wide.* EXCLUDE (row_id), target_prcp_1d AS target_restored
FROM rain_training_set
JOIN (
    FROM scaled_values PIVOT (any_value(scaled) FOR column_name IN (
        'tavg', 'tmin', 'tmax', 'prcp', 'wspd', 'pres', 'prcp_lag_1', 'tavg_lag_1', 'prcp_lag_3', 'tavg_lag_3',
        'prcp_lag_7', 'tavg_lag_7', 'prcp_lag_14', 'tavg_lag_14', 'prcp_lag_30', 'tavg_lag_30',
        'prcp_rolling_mean_7d', 'prcp_rolling_sum_7d', 'prcp_rolling_std_7d', 'tavg_rolling_mean_7d',
        'prcp_rolling_mean_14d', 'prcp_rolling_sum_14d', 'prcp_rolling_std_14d', 'tavg_rolling_mean_14d',
        'prcp_rolling_mean_30d', 'prcp_rolling_sum_30d', 'prcp_rolling_std_30d', 'tavg_rolling_mean_30d',
        'prcp_rolling_mean_90d', 'prcp_rolling_sum_90d', 'prcp_rolling_std_90d', 'tavg_rolling_mean_90d', 'gdd',
        'gdd_cumsum_30d', 'dry_spell_days', 'moisture_index', 'temp_range', 'month_sin', 'month_cos',
        'day_of_year_sin', 'day_of_year_cos', 'heavy_rain', 'moderate_rain', 'light_rain', 'no_rain',
        'heat_stress', 'cold_stress', 'temp_prcp_interaction', 'wind_pressure_interaction', 'prcp_change',
        'temp_change', 'pressure_change',
        'target_prcp_1d' AS target_scaled))) AS wide USING (row_id)
