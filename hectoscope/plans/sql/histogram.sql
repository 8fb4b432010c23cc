WITH samples AS (FROM $measure_values),
spans AS (
    SELECT tabla, col, min(x) - if(min(x) = max(x), 0.5, 0) AS a,
           max(x) + if(min(x) = max(x), 0.5, 0) AS b
    FROM samples GROUP BY ALL
),
counts AS (
    SELECT tabla, col, least(29, floor((x - a) * 30 / (b - a))) AS bin, count(*) AS n
    FROM samples JOIN spans USING (tabla, col) GROUP BY ALL
)
SELECT tabla, col, bin, a + bin * (b - a) / 30 AS lo, a + (bin + 1) * (b - a) / 30 AS hi,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(30))::INT AS bin FROM spans) LEFT JOIN counts USING (tabla, col, bin)
