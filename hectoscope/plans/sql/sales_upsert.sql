SELECT row_id, id_categoria, id_cliente, id_periodo, tipo_mix, id_sku_venta,
       if(liq_um::TEXT LIKE '%nan', NULL, liq_um) AS liq_um, id_entrega
FROM (FROM main.venta_historica UNION ALL BY NAME FROM venta_entregas)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY id_entrega DESC NULLS LAST) = 1
