-- uses: records
SELECT * FROM records WHERE year = (SELECT max(year) FROM records) AND element = 'Area harvested' AND value IS NOT NULL
