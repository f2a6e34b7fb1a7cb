-- uses: series_features
SELECT row_id, location, obs_time, COLUMNS('_rolling_') FROM series_features
