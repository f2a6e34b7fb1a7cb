-- uses: series_rows
WITH months AS (
    SELECT location, year(obs_time)::INTEGER AS year, month(obs_time)::INTEGER AS month, avg(prcp) AS mean_prcp
    FROM series_rows WHERE prcp IS NOT NULL GROUP BY ALL
), trends AS (
    SELECT a.location, a.year, a.month, a.mean_prcp, CASE WHEN count(*) = 13
        THEN sum(b.mean_prcp / if(abs(12 * (a.year - b.year) + a.month - b.month) = 6, 24, 12)) END AS trend
    FROM months a JOIN months b ON a.location = b.location AND abs(12 * (a.year - b.year) + a.month - b.month) <= 6
    GROUP BY 1, 2, 3, 4
), pattern AS (
    SELECT location, month, CASE WHEN count(effect) OVER station = 12 THEN effect - avg(effect) OVER station END AS seasonal
    FROM (SELECT location, month, avg(mean_prcp - trend) AS effect FROM trends GROUP BY ALL)
    WINDOW station AS (PARTITION BY location)
)
SELECT location, year, month, mean_prcp, trend, seasonal, mean_prcp - trend - seasonal AS residual
FROM trends JOIN pattern USING (location, month)
