WITH samples AS (SELECT tipo_mix, liq_um AS v FROM $sales WHERE liq_um > 0 AND liq_um < 10),
shapes AS (
    SELECT tipo_mix, count(*) AS n, min(v) AS a, max(v) AS b, stddev_samp(v) * pow(n, -0.2) AS h
    FROM samples GROUP BY tipo_mix HAVING a < b
),
grid AS (
    SELECT *, a - 3 * h + i * (b - a + 6 * h) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS i FROM shapes)
),
curves AS (
    SELECT tipo_mix, i, x,
           sum(copies * exp(-pow((x - v) / h, 2) / 2)) / (n * h * sqrt(2 * pi())) AS raw
    FROM grid JOIN (SELECT *, count(*) AS copies FROM samples GROUP BY ALL) USING (tipo_mix)
    GROUP BY tipo_mix, n, h, i, x
)
SELECT tipo_mix, i, x, if(raw < 1e-300, 0, raw) AS density FROM curves
