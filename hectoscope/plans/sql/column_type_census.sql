SELECT tabla, count(*) AS n_columnas,
       count(*) FILTER (dtype = 'string') AS columnas_categoricas,
       count(*) FILTER (dtype IN ('int', 'bigint', 'double')) AS columnas_numericas,
       count(*) FILTER (dtype IN ('date', 'timestamp_ntz')) AS columnas_datetime,
       count(*) FILTER (dtype = 'boolean') AS n_columnas_boleanas,
       count(*) FILTER (non_null = 0) AS columnas_vacias
FROM $frame_info
GROUP BY tabla
ORDER BY tabla
