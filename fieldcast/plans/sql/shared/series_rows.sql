-- uses: readings
SELECT * FROM readings WHERE location IS NOT NULL AND obs_time IS NOT NULL
