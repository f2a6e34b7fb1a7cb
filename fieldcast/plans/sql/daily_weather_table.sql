-- uses: series_rows
WITH reports AS (
    SELECT * REPLACE (if(tmin > tmax, NULL, tmin) AS tmin, if(tmin > tmax, NULL, tmax) AS tmax), obs_time::DATE AS obs_date
    FROM series_rows
    QUALIFY row_number() OVER (PARTITION BY location, obs_time ORDER BY row_id DESC) = 1
), calendar AS (
    SELECT location, min(obs_date) + unnest(range(max(obs_date) - min(obs_date) + 1))::INTEGER AS obs_date
    FROM reports GROUP BY location
), means AS (
    SELECT location, obs_date, measure, avg(value) AS value
    FROM (UNPIVOT reports ON tavg, tmin, tmax, prcp, wspd, pres INTO NAME measure VALUE value)
    GROUP BY ALL
), stretches AS (
    SELECT *, lead(obs_date) OVER days - obs_date AS span, lead(value) OVER days - value AS rise
    FROM means WINDOW days AS (PARTITION BY location, measure ORDER BY obs_date)
), filled AS (
    SELECT location, obs_date + step::INTEGER AS obs_date, count_if(step > 0) AS n_filled,
        map(list(measure), list(if(step = 0, value, value + rise * step / span))) AS found
    FROM (SELECT *, unnest(range(if(span <= 4 AND measure <> 'prcp', span, 1))) AS step FROM stretches)
    GROUP BY 1, 2
)
SELECT location, obs_date, coalesce(n_readings, 0) AS n_readings, found['tavg'] AS tavg, found['tmin'] AS tmin,
    found['tmax'] AS tmax, found['prcp'] AS prcp, found['wspd'] AS wspd, found['pres'] AS pres,
    coalesce(n_filled, 0)::INTEGER AS n_filled
FROM calendar
LEFT JOIN (SELECT location, obs_date, count(*) AS n_readings FROM reports GROUP BY ALL) USING (location, obs_date)
LEFT JOIN filled USING (location, obs_date)
