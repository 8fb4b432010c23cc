WITH repeats AS (
    SELECT dataset, count(*) - count(DISTINCT cells) AS surplus FROM $dataset_rows GROUP BY dataset
)
SELECT dataset, n_rows, count(*) AS n_columns, count(*) FILTER (dtype <> 'string') AS n_numeric,
       count(*) FILTER (dtype = 'string') AS n_text,
       sum(n_rows - non_null)::BIGINT AS missing_cells,
       missing_cells / nullif(n_rows * n_columns, 0) AS missing_fraction,
       coalesce(surplus, 0) AS duplicate_rows
FROM $column_counts LEFT JOIN repeats USING (dataset)
GROUP BY dataset, n_rows, surplus
