SELECT dataset, col, count(*) AS count, count(*) FILTER (x < lower OR x > upper) AS outliers,
       round_even(10000 * outliers / count(*), 0) / 100 AS pct_outliers,
       Q1, Q3, Q3 - Q1 AS IQR, lower, upper, min(x) AS min, max(x) AS max
FROM $fenced_cells
GROUP BY dataset, col, Q1, Q3, lower, upper
ORDER BY dataset, pct_outliers DESC, col
