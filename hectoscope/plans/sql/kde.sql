WITH samples AS (SELECT tabla, col, x AS v FROM $measure_values),
shapes AS (
    SELECT tabla, col, count(*) AS n, min(v) AS a, max(v) AS b, stddev_samp(v) * pow(n, -0.2) AS h
    FROM samples GROUP BY tabla, col HAVING a < b
),
curves AS (
    SELECT tabla, col, n, a, b, i, a + i * (b - a) / 199 AS x,
           sum(copies * exp(-pow((a + i * (b - a) / 199 - v) / h, 2) / 2))
               / (n * h * sqrt(2 * pi())) AS raw
    FROM (SELECT *, unnest(range(200))::INT AS i FROM shapes)
    JOIN (SELECT *, count(*) AS copies FROM samples GROUP BY ALL) USING (tabla, col)
    GROUP BY tabla, col, n, a, b, h, i
)
SELECT tabla, col, i, x, if(raw < 1e-300, 0, raw) AS density, density * n * (b - a) / 30 AS scaled
FROM curves
