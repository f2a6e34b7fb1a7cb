-- uses: readings, station_zone_lookup
SELECT readings.*, zone FROM readings LEFT JOIN station_zone_lookup USING (location)
