WITH counts AS (
    SELECT 'venta_historica' AS tabla, count(*) AS n_rows, count(COLUMNS(*)) FROM $sales
    UNION ALL BY NAME
    SELECT 'venta_entregas' AS tabla, count(*) AS n_rows, count(COLUMNS(*))
    FROM (SELECT * REPLACE (if(liq_um::TEXT LIKE '%nan', NULL, liq_um) AS liq_um)
          FROM venta_entregas)
    UNION ALL BY NAME
    SELECT 'base_clientes' AS tabla, count(*) AS n_rows, count(COLUMNS(*)) FROM base_clientes
    UNION ALL BY NAME
    SELECT 'info_distritos' AS tabla, count(*) AS n_rows, count(COLUMNS(*)) FROM $districts
    UNION ALL BY NAME
    SELECT 'datos_macro' AS tabla, count(*) AS n_rows, count(COLUMNS(*)) FROM $indicators
)
SELECT tabla, col, position, dtype, n_rows, non_null
FROM (FROM counts UNPIVOT (non_null FOR col IN (COLUMNS(* EXCLUDE (tabla, n_rows)))))
JOIN $staging_columns USING (tabla, col)
