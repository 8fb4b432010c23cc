-- The columns of the staging tables, with Spark's names for their types.
SELECT table_name AS tabla, column_name AS col, ordinal_position::INT AS position,
       CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS dtype
FROM information_schema.columns
WHERE table_name IN ('venta_historica', 'venta_entregas', 'base_clientes', 'info_distritos',
                     'datos_macro')
