SELECT id_periodo AS periodo, id_categoria, tipo_mix, count(*) AS cantidad_ventas,
       sum(liq_um) AS venta_hecto_litros
FROM $sales
GROUP BY ALL
ORDER BY periodo NULLS LAST
