-- uses: records
SELECT (row_number() OVER (ORDER BY row_id))::INT AS ordinal, * FROM records QUALIFY ordinal <= 5
