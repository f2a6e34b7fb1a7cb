-- uses: records
WITH bounds AS (
    SELECT min(value) - if(min(value) = max(value), 0.5, 0) AS lo, max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM records
    HAVING count(value) > 0),
bins AS (
    SELECT bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 50 AS lower_edge,
        if(bin_no = 49, hi, lo + (bin_no + 1) * (hi - lo) / 50) AS upper_edge
    FROM (SELECT *, unnest(range(50)) AS bin_no FROM bounds))
SELECT bin_no, lower_edge, upper_edge, count(value) AS n_values
FROM bins LEFT JOIN records ON value >= lower_edge AND (value < upper_edge OR bin_no = 49)
GROUP BY bin_no, lower_edge, upper_edge
