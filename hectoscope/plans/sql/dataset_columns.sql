-- The columns of the five datasets.
WITH tables(dataset, table_name) AS (
    VALUES ('clientes', 'base_clientes'), ('barrios', 'info_distritos'),
           ('macro_vars', 'datos_macro'), ('ventas_cervezas', 'venta_historica'),
           ('ventas_analcoholicos', 'venta_historica')
)
SELECT dataset, col, row_number() OVER (PARTITION BY dataset ORDER BY position)::INT AS position,
       dtype
FROM tables JOIN $staging_columns ON tabla = table_name
WHERE col <> 'row_id'
