-- The rows of a table called facts, which the caller defines, joined to the three dimensions.
SELECT f.*, c.* EXCLUDE id_cliente, d.* EXCLUDE id_barrio, m.* EXCLUDE id_periodo
FROM facts f
LEFT JOIN base_clientes c ON f.id_cliente IS NOT DISTINCT FROM c.id_cliente
LEFT JOIN $districts d ON c.id_barrio IS NOT DISTINCT FROM d.id_barrio
LEFT JOIN $indicators m ON f.id_periodo IS NOT DISTINCT FROM m.id_periodo
