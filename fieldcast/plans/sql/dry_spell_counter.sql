-- uses: series_features
SELECT row_id, location, obs_time, dry_spell_days, moisture_index FROM series_features
