WITH volumes AS (SELECT *, id_cliente AS series FROM $dense_panel),
features AS (
    SELECT * EXCLUDE (volumen_sem_fut, R, nth) RENAME (series AS id_cliente),
           least(12, nth - max(nth) FILTER (compra = 1)
                               OVER (PARTITION BY series ORDER BY nth))::INT AS recency_months
    FROM (SELECT *, row_number() OVER (PARTITION BY series ORDER BY id_periodo) AS nth
          FROM $series_features)
)
SELECT *
FROM features
LEFT JOIN $customer_attributes USING (id_cliente)
LEFT JOIN (SELECT id_barrio, min(COLUMNS(* EXCLUDE id_barrio)) FROM $districts GROUP BY id_barrio)
    USING (id_barrio)
LEFT JOIN (SELECT id_periodo, min(COLUMNS(* EXCLUDE id_periodo)) FROM $indicators GROUP BY ALL)
    USING (id_periodo)
