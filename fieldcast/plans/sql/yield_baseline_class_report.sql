-- uses: class_moves
WITH counts AS (
    SELECT label, count(*) FILTER (actual_class = label) AS support, count(*) FILTER (predicted_class = label) AS claimed,
        count(*) FILTER (actual_class = predicted_class) AS hits
    FROM (SELECT *, unnest(list_distinct([actual_class, predicted_class])) AS label FROM class_moves)
    GROUP BY label),
scores AS (
    SELECT label, if(claimed = 0, 0, hits / claimed) AS p, if(support = 0, 0, hits / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1, support
    FROM counts)
SELECT label, p AS "precision", r AS recall, f1, support::BIGINT AS support,
    (SELECT sum(hits) / sum(support) FROM counts) AS accuracy
FROM (
    FROM scores
    UNION ALL
    SELECT 'macro_avg', avg(p), avg(r), avg(f1), sum(support) FROM scores
    UNION ALL
    SELECT 'weighted_avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
        sum(f1 * support) / sum(support), sum(support)
    FROM scores)
WHERE support IS NOT NULL
