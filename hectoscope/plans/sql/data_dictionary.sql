SELECT dataset, col, dtype, n_rows, nunique,
       round_even(10000 * (n_rows - non_null) / nullif(n_rows, 0), 0) / 100 AS null_pct
FROM $column_counts
ORDER BY dataset, col
