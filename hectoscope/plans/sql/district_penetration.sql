WITH volumes AS (
    SELECT id_cliente, sum(volumen) AS bought
    FROM $beer_months WHERE id_periodo // 100 = 2024 GROUP BY ALL
),
served AS (
    SELECT id_barrio, n_habitantes, count(id_cliente) AS n_customers,
           count(*) FILTER (bought > 0) AS n_buyers, coalesce(sum(bought), 0) AS volumen,
           if(n_habitantes > 0, 1000 * volumen / n_habitantes, NULL) AS hl_per_1000
    FROM (SELECT id_barrio, min(n_habitantes) AS n_habitantes
          FROM info_distritos WHERE id_barrio IS NOT NULL GROUP BY ALL)
    LEFT JOIN $customer_attributes USING (id_barrio)
    LEFT JOIN volumes USING (id_cliente)
    GROUP BY id_barrio, n_habitantes
)
SELECT *, if(hl_per_1000 IS NULL, NULL, rank() OVER (ORDER BY hl_per_1000 DESC NULLS LAST))::INT
              AS rank
FROM served
