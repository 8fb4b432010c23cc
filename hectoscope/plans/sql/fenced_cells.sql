-- The finite numeric cells of the five datasets, with their column's quartiles and fences.
WITH cells AS (FROM $dataset_cells WHERE x IS NOT NULL)
SELECT *, Q1 - 1.5 * (Q3 - Q1) AS lower, Q3 + 1.5 * (Q3 - Q1) AS upper
FROM cells
JOIN (SELECT dataset, col, quantile_cont(x, 0.25) AS Q1, quantile_cont(x, 0.75) AS Q3
      FROM cells GROUP BY ALL) USING (dataset, col)
