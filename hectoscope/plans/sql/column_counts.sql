-- Rows, values and distinct values of every column of the five datasets.
SELECT dataset, col, position, listed.dtype, count(cell.dtype) AS n_rows, count(text) AS non_null,
       count(DISTINCT text) AS nunique
FROM $dataset_columns listed LEFT JOIN $dataset_cells cell USING (dataset, col)
GROUP BY ALL
