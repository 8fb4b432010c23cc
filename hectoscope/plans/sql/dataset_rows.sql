-- The rows of the five datasets: a label, the expected key, and the cells as text.
SELECT 'clientes' AS dataset, id_cliente AS label, [id_cliente] AS key,
       [id_cliente::TEXT, id_barrio::TEXT, id_comuna::TEXT, segmento, canal, descr_flag_patente]
           AS cells
FROM base_clientes
UNION ALL
SELECT 'barrios', id_barrio, [id_barrio],
       [id_barrio::TEXT, indice_gse::TEXT, n_habitantes::TEXT, n_ptos_interes::TEXT,
        superficie_km2::TEXT, densidad_hab::TEXT]
FROM $districts
UNION ALL
SELECT 'macro_vars', id_periodo, [id_periodo],
       [id_periodo::TEXT, uf::TEXT, dolar::TEXT, (ipc + 0)::TEXT, imacec::TEXT, tpm::TEXT,
        tasa_desempleo::TEXT]
FROM $indicators
UNION ALL
SELECT if(id_categoria = 1, 'ventas_cervezas', 'ventas_analcoholicos'), row_id,
       [id_cliente, id_periodo, id_sku_venta],
       [id_categoria::TEXT, id_cliente::TEXT, id_periodo::TEXT, tipo_mix, id_sku_venta::TEXT,
        (liq_um + 0)::TEXT]
FROM $sales
WHERE id_categoria IN (1, 3)
