SELECT row_id,
       id_cliente IS NULL OR id_periodo IS NULL OR id_sku_venta IS NULL AS missing_key,
       is_month IS FALSE AS invalid_period,
       liq_um IS NULL AS missing_volume,
       (liq_um < 0) IS TRUE AS negative_volume,
       row_number() OVER (PARTITION BY id_categoria, id_cliente, id_periodo, id_sku_venta
                          ORDER BY row_id) > 1 AS duplicate_key
FROM $sales
QUALIFY missing_key OR invalid_period OR missing_volume OR negative_volume OR duplicate_key
