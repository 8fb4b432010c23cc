SELECT segmento, canal, count(DISTINCT id_cliente) AS n_customers, count(*) AS n_rows,
       avg(volumen_sem_dif6_fut) AS mean_target, median(volumen_sem_dif6_fut) AS median_target,
       avg((volumen_sem_dif6_fut > 0)::INT) AS share_growing
FROM $beer_panel LEFT JOIN $customer_attributes USING (id_cliente)
WHERE volumen_sem_dif6_fut IS NOT NULL
GROUP BY ALL
