WITH months AS (FROM $beer_months),
calendar AS (
    SELECT id_cliente, unnest(generate_series(min(month), max(month))) AS month
    FROM months GROUP BY id_cliente
)
SELECT id_cliente, (month // 12 * 100 + month % 12 + 1)::INT AS id_periodo,
       coalesce(months.volumen, 0) AS volumen, months.volumen IS NULL AS filled
FROM calendar LEFT JOIN months USING (id_cliente, month)
