-- Linear and rank correlation per pair of a table paired(col_a, col_b, x, y, kx, ky), which the
-- caller defines. The values x and y are ranked by the keys kx and ky.
WITH ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY col_a, col_b ORDER BY kx)
               + (count(*) OVER (PARTITION BY col_a, col_b, kx) - 1) / 2 AS rx,
           rank() OVER (PARTITION BY col_a, col_b ORDER BY ky)
               + (count(*) OVER (PARTITION BY col_a, col_b, ky) - 1) / 2 AS ry
    FROM paired WHERE isfinite(x) AND isfinite(y)
)
SELECT col_a, col_b, count(x) AS n,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(rx, ry), NULL) AS spearman
FROM (SELECT DISTINCT col_a, col_b FROM paired) LEFT JOIN ranked USING (col_a, col_b)
GROUP BY ALL
