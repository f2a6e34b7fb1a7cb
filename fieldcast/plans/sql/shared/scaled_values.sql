-- uses: training_values, rain_scaler_stats
SELECT row_id, split, column_name, (value - mean_value) / scale AS scaled
FROM training_values JOIN rain_scaler_stats USING (column_name)
