WITH totals AS (
    SELECT id_categoria, id_periodo // 100 * 12 + id_periodo % 100 AS month,
           coalesce(sum(liq_um), 0) AS volumen
    FROM $sales WHERE is_month GROUP BY ALL
),
figures AS (
    SELECT indicator, id_periodo // 100 * 12 + id_periodo % 100 AS month, min(x) AS x
    FROM $indicators UNPIVOT (x FOR indicator IN (uf, dolar, ipc, imacec, tpm, tasa_desempleo))
    WHERE isfinite(x) AND id_periodo % 100 BETWEEN 1 AND 12
    GROUP BY ALL
),
pairs AS (
    SELECT id_categoria, indicator, t.month - f.month AS lag_months, volumen, x
    FROM totals t JOIN figures f ON t.month - f.month BETWEEN 0 AND 6
),
wanted AS (
    SELECT *, unnest(range(7))::INT AS lag_months
    FROM (SELECT *, unnest(['uf', 'dolar', 'ipc', 'imacec', 'tpm', 'tasa_desempleo']) AS indicator
          FROM (SELECT unnest([1, 3]) AS id_categoria))
)
SELECT id_categoria, indicator, lag_months, count(x) AS n,
       if(min(x) < max(x) AND min(volumen) < max(volumen), corr(volumen, x), NULL) AS pearson
FROM wanted LEFT JOIN pairs USING (id_categoria, indicator, lag_months)
GROUP BY ALL
