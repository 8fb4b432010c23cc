WITH sold AS (FROM $sales WHERE id_categoria IN (1, 3)),
homes AS (SELECT DISTINCT id_cliente, id_barrio FROM base_clientes WHERE id_barrio IS NOT NULL),
checked AS (
    SELECT id_categoria, liq_um, 'base_clientes' AS dimension, id_cliente IS NOT NULL AS has_key,
           (SELECT count(*) FROM base_clientes c WHERE c.id_cliente = s.id_cliente) AS matches
    FROM sold s
    UNION ALL
    SELECT id_categoria, liq_um, 'datos_macro', id_periodo IS NOT NULL,
           (SELECT count(*) FROM datos_macro m WHERE m.id_periodo = s.id_periodo)
    FROM sold s
    UNION ALL
    SELECT id_categoria, liq_um, 'info_distritos',
           EXISTS (FROM homes h WHERE h.id_cliente = s.id_cliente),
           (SELECT count(*) FROM homes h JOIN info_distritos USING (id_barrio)
            WHERE h.id_cliente = s.id_cliente)
    FROM sold s
)
SELECT id_categoria, dimension,
       CASE WHEN NOT has_key THEN 'no_key' WHEN matches = 0 THEN 'unmatched'
            WHEN matches = 1 THEN 'single' ELSE 'multiple' END AS status,
       count(*) AS n_rows, coalesce(sum(liq_um), 0) AS volumen
FROM checked
GROUP BY ALL
