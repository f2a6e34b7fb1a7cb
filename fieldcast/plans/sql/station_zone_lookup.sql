SELECT *, count(*) OVER (PARTITION BY zone) AS zone_stations
FROM (
    SELECT location, arg_max(zone, list_id) AS zone, count(DISTINCT zone) AS n_zones_listed
    FROM (SELECT list_id, zone, unnest(locations) AS location FROM zone_lists)
    WHERE location IS NOT NULL
    GROUP BY location)
