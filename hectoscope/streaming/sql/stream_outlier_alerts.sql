SELECT id_entrega, row_id, tipo_mix, liq_um, q1 - 1.5 * (q3 - q1) AS lower,
       q3 + 1.5 * (q3 - q1) AS upper, if(liq_um < lower, 'low', 'high') AS side
FROM $deliveries JOIN $box_stats_by_group USING (tipo_mix)
WHERE liq_um < lower OR liq_um > upper
