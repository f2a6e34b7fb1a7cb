-- uses: climate_feature_table
SELECT * FROM climate_feature_table WHERE COLUMNS(*) IS NOT NULL
