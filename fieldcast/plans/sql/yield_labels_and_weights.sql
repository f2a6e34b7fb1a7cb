-- uses: yield_modelling_table
WITH sizes AS (
    SELECT yield_class, count(*) AS c, sum(count(*)) OVER () AS n, (sum(count(*)) OVER () + 4) // 5 AS t
    FROM yield_modelling_table
    WHERE log_area IS NOT NULL
    GROUP BY yield_class),
quotas AS (
    SELECT yield_class, c,
        t * c // n + if(row_number() OVER (ORDER BY t * c % n DESC, yield_class) <= t - sum(t * c // n) OVER (), 1, 0) AS quota
    FROM sizes)
SELECT yield_class, (row_number() OVER (ORDER BY yield_class) - 1)::INT AS label_code,
    (c - quota)::BIGINT AS n_train, quota::BIGINT AS n_test,
    sum(c - quota) OVER () / (count(*) OVER () * (c - quota)) AS weight
FROM quotas
WHERE c > quota
