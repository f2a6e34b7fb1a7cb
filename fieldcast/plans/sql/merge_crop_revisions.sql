-- uses: records
WITH stored AS (
    FROM records
    QUALIFY row_number() OVER (PARTITION BY area_code, item, element, year ORDER BY value IS NULL, row_id) = 1),
winners AS (
    FROM crop_revisions
    QUALIFY row_number() OVER (PARTITION BY area_code, item, element, year ORDER BY released_on DESC, revision_id DESC) = 1)
SELECT area_code, item, element, year,
    if(revision_id IS NULL, s.unit, w.unit) AS unit,
    if(revision_id IS NULL, s.value, if(isnan(w.value), NULL, w.value)) AS value,
    if(revision_id IS NULL, s.flag, w.flag) AS flag,
    if(revision_id IS NULL, NULL, s.value) AS previous_value,
    released_on,
    CASE WHEN revision_id IS NULL THEN 'kept' WHEN row_id IS NULL THEN 'inserted' ELSE 'updated' END AS status
FROM stored AS s FULL JOIN winners AS w USING (area_code, item, element, year)
WHERE item IS NOT NULL AND element IS NOT NULL AND year IS NOT NULL
