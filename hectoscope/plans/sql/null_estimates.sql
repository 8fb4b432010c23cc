WITH counts AS (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM venta_historica)
SELECT col AS column_name, position, dtype AS data_type, n_rows AS approx_rows,
       n_rows - filled AS approx_n_nulos,
       coalesce(round(10000 * approx_n_nulos / nullif(n_rows, 0)) / 100, 0) AS pct_null_est
FROM (FROM counts UNPIVOT (filled FOR col IN (COLUMNS(* EXCLUDE n_rows))))
JOIN $staging_columns USING (col)
WHERE tabla = 'venta_historica'
ORDER BY position
