WITH points AS (
    SELECT d.periodo, id_categoria, tipo_mix, cantidad_ventas, venta_hecto_litros AS volume
    FROM $period_mix_sales t JOIN $period_to_date d ON t.periodo = d.id_periodo
    WHERE status = 'valid' AND tipo_mix IS NOT NULL
)
SELECT * FROM (
    SELECT 'volume_' || id_categoria AS series, periodo, tipo_mix, volume AS value
    FROM points WHERE id_categoria IN (1, 3)
    UNION ALL
    SELECT 'rows_3', periodo, tipo_mix, cantidad_ventas FROM points WHERE id_categoria = 3
    UNION ALL
    SELECT 'volume_tea', periodo, tipo_mix, volume
    FROM points WHERE id_categoria = 3 AND tipo_mix = 'TEA'
)
WHERE value IS NOT NULL
