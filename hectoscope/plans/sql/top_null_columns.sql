WITH feature_counts AS (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM $feature_table),
counts AS (
    SELECT dataset, col, n_rows, non_null FROM $column_counts
    UNION ALL
    SELECT 'dataset_cervezas', col, n_rows, non_null
    FROM feature_counts UNPIVOT (non_null FOR col IN (COLUMNS(* EXCLUDE n_rows)))
)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY non_null, col)::INT AS rank, col,
       (n_rows - non_null) / n_rows AS null_pct
FROM counts
WHERE n_rows > 0
QUALIFY rank <= 10
