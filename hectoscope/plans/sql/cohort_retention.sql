WITH purchases AS (FROM $beer_months WHERE volumen > 0),
starts AS (
    SELECT id_cliente, min(id_periodo) AS cohort, min(month) AS first_month
    FROM purchases GROUP BY id_cliente
),
followed AS (
    SELECT *, unnest(range(first_month, (SELECT max(month) + 1 FROM $beer_months)))::INT AS month
    FROM starts
)
SELECT cohort, month // 12 * 100 + month % 12 + 1 AS id_periodo, month - first_month AS age,
       count(*) AS n_customers, count(volumen) AS n_buyers, n_buyers / n_customers AS retention,
       coalesce(sum(volumen), 0) AS volumen
FROM followed LEFT JOIN purchases USING (id_cliente, month)
GROUP BY cohort, month, first_month
