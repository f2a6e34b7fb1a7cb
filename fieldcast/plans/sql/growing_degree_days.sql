-- uses: series_features
SELECT row_id, location, obs_time, gdd, gdd_cumsum_30d FROM series_features
