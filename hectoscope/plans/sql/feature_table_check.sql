WITH features AS (FROM $feature_table),
cells AS (
    SELECT col, cell.dtype AS dtype, cell.text AS text, n_rows, duplicate_keys,
           if(dtype <> 'VARCHAR' AND isfinite(TRY_CAST(text AS DOUBLE)),
              TRY_CAST(text AS DOUBLE), NULL) AS x
    FROM (SELECT (SELECT count(*) FROM features) AS n_rows,
                 (SELECT count(*) - count(DISTINCT (id_cliente, id_periodo)) FROM features)
                     AS duplicate_keys,
                 {'dtype': typeof(COLUMNS(*)), 'text': COLUMNS(*)::TEXT}
          FROM features)
    UNPIVOT (cell FOR col IN (COLUMNS(* EXCLUDE (n_rows, duplicate_keys))))
)
SELECT col,
       CASE dtype WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(dtype) END
           AS dtype,
       n_rows, count(text) AS non_null, (n_rows - count(text)) / n_rows AS null_fraction,
       avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, quantile_cont(x, 0.25) AS q1,
       median(x) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max, duplicate_keys
FROM cells
GROUP BY col, cells.dtype, n_rows, duplicate_keys
