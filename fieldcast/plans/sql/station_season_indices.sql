-- uses: climate_feature_table
SELECT location, year, season, count(*) AS n_rows, coalesce(sum(prcp), 0) AS total_prcp, sum(gdd) AS total_gdd,
    sum(no_rain)::BIGINT AS n_no_rain, sum(light_rain)::BIGINT AS n_light_rain,
    sum(moderate_rain)::BIGINT AS n_moderate_rain, sum(heavy_rain)::BIGINT AS n_heavy_rain,
    sum(heat_stress)::BIGINT AS n_heat_stress, sum(cold_stress)::BIGINT AS n_cold_stress,
    max(dry_spell_days) AS max_dry_spell
FROM climate_feature_table
GROUP BY location, year, season
