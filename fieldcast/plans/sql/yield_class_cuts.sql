-- uses: classified_yields
SELECT yield_class, count(*) AS n_rows, round_even(100 * count(*) / sum(count(*)) OVER () * 100, 0) / 100 AS pct,
    low_cut, high_cut
FROM classified_yields
GROUP BY yield_class, low_cut, high_cut
