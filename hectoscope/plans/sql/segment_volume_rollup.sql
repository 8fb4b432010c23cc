WITH sold AS (
    SELECT *, id_periodo // 100 AS sale_year,
           unnest(['segmento_canal', 'segmento', 'canal', 'total']) AS level
    FROM $sales LEFT JOIN $customer_attributes USING (id_cliente)
    WHERE id_categoria IN (1, 3) AND is_month
)
SELECT id_categoria, sale_year, level, if(level LIKE 'segmento%', sold.segmento, NULL) AS segmento,
       if(level LIKE '%canal', sold.canal, NULL) AS canal, count(*) AS n_rows,
       count(DISTINCT id_cliente) AS n_customers, coalesce(sum(liq_um), 0) AS volumen
FROM sold
GROUP BY ALL
