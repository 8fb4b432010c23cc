WITH buyers AS (
    SELECT id_cliente, 202412 - max(id_periodo) AS recency, count(*)::INT AS frequency,
           sum(m.volumen) AS volumen
    FROM $beer_months m WHERE id_periodo // 100 = 2024 AND m.volumen > 0 GROUP BY ALL
)
SELECT *, (5 - 5 * (rank() OVER (ORDER BY recency) - 1) // count(*) OVER ())::INT AS r_score,
       (5 - 5 * (rank() OVER (ORDER BY frequency DESC) - 1) // count(*) OVER ())::INT AS f_score,
       (5 - 5 * (rank() OVER (ORDER BY volumen DESC) - 1) // count(*) OVER ())::INT AS v_score
FROM buyers
