-- Net beer volume per customer and calendar month, which month numbers consecutively.
SELECT id_cliente, id_periodo, id_periodo // 100 * 12 + id_periodo % 100 - 1 AS month,
       coalesce(sum(liq_um), 0) AS volumen
FROM $sales
WHERE id_categoria = 1 AND id_cliente IS NOT NULL AND is_month
GROUP BY ALL
