-- The sales history with NaN as null, and whether each period code is a month. NaN is found by its
-- text, because DuckDB may answer isnan() from Parquet statistics, which leave NaN out.
SELECT * REPLACE (if(liq_um::TEXT LIKE '%nan', NULL, liq_um) AS liq_um),
       id_periodo BETWEEN 190001 AND 209912 AND id_periodo % 100 BETWEEN 1 AND 12 AS is_month
FROM venta_historica
