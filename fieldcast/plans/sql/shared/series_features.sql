-- uses: series_rows
SELECT row_id, location, obs_time, station_id, tavg, tmin, tmax, prcp, wspd, pres,
    lag(prcp, 1) OVER w AS prcp_lag_1, lag(tavg, 1) OVER w AS tavg_lag_1,
    lag(prcp, 3) OVER w AS prcp_lag_3, lag(tavg, 3) OVER w AS tavg_lag_3,
    lag(prcp, 7) OVER w AS prcp_lag_7, lag(tavg, 7) OVER w AS tavg_lag_7,
    lag(prcp, 14) OVER w AS prcp_lag_14, lag(tavg, 14) OVER w AS tavg_lag_14,
    lag(prcp, 30) OVER w AS prcp_lag_30, lag(tavg, 30) OVER w AS tavg_lag_30,
    avg(prcp) OVER w7 AS prcp_rolling_mean_7d, sum(prcp) OVER w7 AS prcp_rolling_sum_7d,
    stddev_samp(prcp) OVER w7 AS prcp_rolling_std_7d, avg(tavg) OVER w7 AS tavg_rolling_mean_7d,
    avg(prcp) OVER w14 AS prcp_rolling_mean_14d, sum(prcp) OVER w14 AS prcp_rolling_sum_14d,
    stddev_samp(prcp) OVER w14 AS prcp_rolling_std_14d, avg(tavg) OVER w14 AS tavg_rolling_mean_14d,
    avg(prcp) OVER w30 AS prcp_rolling_mean_30d, sum(prcp) OVER w30 AS prcp_rolling_sum_30d,
    stddev_samp(prcp) OVER w30 AS prcp_rolling_std_30d, avg(tavg) OVER w30 AS tavg_rolling_mean_30d,
    avg(prcp) OVER w90 AS prcp_rolling_mean_90d, sum(prcp) OVER w90 AS prcp_rolling_sum_90d,
    stddev_samp(prcp) OVER w90 AS prcp_rolling_std_90d, avg(tavg) OVER w90 AS tavg_rolling_mean_90d,
    greatest((tmax + tmin) / 2 - 10, 0) AS gdd,
    sum(greatest((tmax + tmin) / 2 - 10, 0)) OVER w30 AS gdd_cumsum_30d,
    count(*) FILTER (prcp < 1) OVER (PARTITION BY location, breaks ORDER BY obs_time, row_id) AS dry_spell_days,
    prcp / nullif(avg(prcp) OVER w30 + 0.1, 0) AS moisture_index,
    tmax - tmin AS temp_range,
    sin(2 * pi() * month(obs_time) / 12) AS month_sin,
    cos(2 * pi() * month(obs_time) / 12) AS month_cos,
    sin(2 * pi() * dayofyear(obs_time) / 365) AS day_of_year_sin,
    cos(2 * pi() * dayofyear(obs_time) / 365) AS day_of_year_cos,
    if(prcp > 50, 1, 0) AS heavy_rain,
    if(prcp > 10 AND prcp <= 50, 1, 0) AS moderate_rain,
    if(prcp > 1 AND prcp <= 10, 1, 0) AS light_rain,
    if(prcp <= 1, 1, 0) AS no_rain,
    if(tmax > 35, 1, 0) AS heat_stress,
    if(tmin < 10, 1, 0) AS cold_stress,
    tavg * prcp AS temp_prcp_interaction,
    wspd * pres AS wind_pressure_interaction,
    prcp - lag(prcp) OVER w AS prcp_change,
    tavg - lag(tavg) OVER w AS temp_change,
    pres - lag(pres) OVER w AS pressure_change
FROM (
    SELECT *, sum(if(prcp < 1, 0, 1)) OVER (PARTITION BY location ORDER BY obs_time, row_id) AS breaks
    FROM series_rows)
WINDOW w AS (PARTITION BY location ORDER BY obs_time, row_id),
    w7 AS (w ROWS 6 PRECEDING),
    w14 AS (w ROWS 13 PRECEDING),
    w30 AS (w ROWS 29 PRECEDING),
    w90 AS (w ROWS 89 PRECEDING)
