-- The finite values x of the charted columns.
SELECT * FROM (
    SELECT 'info_distritos' AS tabla, col, x::DOUBLE AS x
    FROM $districts
    UNPIVOT (x FOR col IN (indice_gse, n_habitantes, n_ptos_interes, superficie_km2))
    UNION ALL
    SELECT 'datos_macro', col, x
    FROM $indicators UNPIVOT (x FOR col IN (uf, dolar, ipc, imacec, tpm, tasa_desempleo))
    UNION ALL
    SELECT 'venta_historica', 'liq_um', liq_um FROM $sales
)
WHERE isfinite(x)
