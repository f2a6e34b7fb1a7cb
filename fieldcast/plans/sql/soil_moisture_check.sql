-- uses: series_features
WITH soil AS (
    SELECT location, obs_date, layer, avg(value) AS soil
    FROM (UNPIVOT soil_moisture ON topsoil, root_zone INTO NAME layer VALUE value)
    WHERE value BETWEEN 0 AND 100
    GROUP BY ALL
), closing AS (
    SELECT location, obs_time::DATE AS obs_date, moisture_index, dry_spell_days::DOUBLE AS dry_spell_days,
        COLUMNS('prcp_rolling_sum_')
    FROM series_features
    QUALIFY row_number() OVER (PARTITION BY location, obs_time::DATE ORDER BY obs_time DESC, row_id DESC) = 1
)
SELECT location, layer, indicator, count(*) AS n_days, avg(soil) AS mean_soil,
    CASE WHEN count(*) >= 3 AND least(max(soil) - min(soil), max(value) - min(value)) >= 1e-6
        THEN corr(soil, value) END AS correlation
FROM soil
JOIN (UNPIVOT closing ON COLUMNS(* EXCLUDE (location, obs_date)) INTO NAME indicator VALUE value) USING (location, obs_date)
GROUP BY location, layer, indicator
