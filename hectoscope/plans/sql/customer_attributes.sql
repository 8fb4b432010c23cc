-- One row per customer, with the smallest value of each attribute.
SELECT id_cliente, min(COLUMNS(* EXCLUDE id_cliente))
FROM base_clientes
WHERE id_cliente IS NOT NULL
GROUP BY id_cliente
