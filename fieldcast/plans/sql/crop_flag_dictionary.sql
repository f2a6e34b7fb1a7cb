SELECT DISTINCT flag, flag_description FROM crop_records
