SELECT 'clientes' AS dataset, * FROM base_clientes
UNION ALL BY NAME SELECT 'barrios' AS dataset, * FROM info_distritos
UNION ALL BY NAME SELECT 'macro_vars' AS dataset, * FROM datos_macro
