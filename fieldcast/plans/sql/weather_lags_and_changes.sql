-- uses: series_features
SELECT row_id, location, obs_time, COLUMNS('_lag_|_change$') FROM series_features
