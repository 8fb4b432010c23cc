WITH centred AS (
    SELECT id_cliente, series, row_number() OVER (own ORDER BY id_periodo) AS nth,
           x - avg(x) OVER own AS d, var_pop(x) OVER own * count(*) OVER own AS squares
    FROM $beer_panel UNPIVOT (x FOR series IN (volumen, volumen_dif1, volumen_dif1_dif12))
    WINDOW own AS (PARTITION BY id_cliente, series)
    QUALIFY count(*) OVER own >= 24 AND min(x) OVER own < max(x) OVER own
),
by_customer AS (
    SELECT id_cliente, series, b.nth - a.nth AS lag, sum(a.d * b.d / a.squares) AS acf
    FROM centred a JOIN centred b USING (id_cliente, series)
    WHERE b.nth - a.nth BETWEEN 1 AND 18
    GROUP BY ALL
),
wanted AS (
    SELECT *, unnest(range(1, 19))::INT AS lag
    FROM (SELECT unnest(['volumen', 'volumen_dif1', 'volumen_dif1_dif12']) AS series)
)
SELECT series, lag, count(acf) AS n_customers, avg(acf) AS mean_acf, median(acf) AS median_acf
FROM wanted LEFT JOIN by_customer USING (series, lag)
GROUP BY ALL
