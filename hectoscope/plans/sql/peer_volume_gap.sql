WITH buyers AS (
    SELECT id_cliente, canal, id_comuna, sum(m.volumen) AS volumen
    FROM $beer_months m JOIN $customer_attributes USING (id_cliente)
    WHERE id_periodo // 100 = 2024 AND canal IS NOT NULL AND id_comuna IS NOT NULL
    GROUP BY ALL HAVING sum(m.volumen) > 0
)
SELECT *, count(*) OVER peers AS n_peers, quantile_cont(volumen, 0.75) OVER peers AS peer_p75,
       greatest(peer_p75 - volumen, 0) AS gap
FROM buyers
WINDOW peers AS (PARTITION BY canal, id_comuna)
