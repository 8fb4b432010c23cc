SELECT id_cliente, id_periodo, volumen, (volumen > 0)::BIGINT AS compra,
       least(12, month - max(month) FILTER (volumen > 0)
                             OVER (PARTITION BY id_cliente ORDER BY month))::INT AS recency_months
FROM $beer_months
