SELECT * REPLACE (if(isnan(value), NULL, value) AS value) FROM crop_records
