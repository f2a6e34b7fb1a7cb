-- uses: series_features
SELECT row_id, location, obs_time, count(*) OVER (PARTITION BY location) AS n_rows,
    prcp_rolling_sum_7d, prcp_rolling_sum_30d, prcp_rolling_sum_90d, gdd_cumsum_30d, dry_spell_days, moisture_index
FROM series_features
QUALIFY row_number() OVER (PARTITION BY location ORDER BY obs_time DESC, row_id DESC) = 1
