-- uses: class_moves
SELECT actual_class, predicted_class, actual_order, predicted_order, coalesce(n_rows, 0) AS n_rows
FROM (
    SELECT (cell // 3)::INT AS actual_order, (cell % 3)::INT AS predicted_order,
        ['Low', 'Medium', 'High'][actual_order + 1] AS actual_class,
        ['Low', 'Medium', 'High'][predicted_order + 1] AS predicted_class
    FROM range(9) AS cells(cell))
LEFT JOIN (
    SELECT actual_class, predicted_class, count(*) AS n_rows FROM class_moves GROUP BY ALL)
    USING (actual_class, predicted_class)
