-- Net volume per category, family and calendar month.
SELECT id_categoria, tipo_mix, id_periodo, coalesce(sum(liq_um), 0) AS volumen
FROM $sales
WHERE id_categoria IN (1, 3) AND tipo_mix IS NOT NULL AND is_month
GROUP BY ALL
