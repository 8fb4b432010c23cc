WITH monthly AS MATERIALIZED (FROM $monthly_beer_numbers),
categories AS (
    SELECT id, col, level
    FROM (SELECT DISTINCT id, segmento, canal, descr_flag_patente FROM monthly)
    UNPIVOT INCLUDE NULLS (level FOR col IN (segmento, canal, descr_flag_patente))
    QUALIFY count(DISTINCT level) OVER (PARTITION BY col) <= 100
),
numbers AS (
    SELECT *, min(x) OVER (PARTITION BY col) AS lo, max(x) OVER (PARTITION BY col) AS hi
    FROM monthly
),
levels AS (
    FROM categories
    UNION ALL
    SELECT id, col, CASE WHEN x IS NULL THEN NULL WHEN lo = hi THEN '0'
                         ELSE least(9, floor((x - lo) * 10 / (hi - lo)))::INT::TEXT END
    FROM numbers
),
cells AS (
    SELECT a.col AS col_a, b.col AS col_b, a.level AS x, b.level AS y, count(*) AS seen
    FROM categories a JOIN levels b USING (id) WHERE a.col <> b.col GROUP BY ALL
),
observed AS (FROM cells WHERE x IS NOT NULL AND y IS NOT NULL),
expected AS (
    SELECT col_a, col_b, x, y, coalesce(seen, 0) AS seen, by_x * by_y / total AS due
    FROM (SELECT col_a, col_b, x, sum(seen) AS by_x FROM observed GROUP BY ALL)
    JOIN (SELECT col_a, col_b, y, sum(seen) AS by_y FROM observed GROUP BY ALL) USING (col_a, col_b)
    JOIN (SELECT col_a, col_b, sum(seen) AS total FROM observed GROUP BY ALL) USING (col_a, col_b)
    LEFT JOIN observed USING (col_a, col_b, x, y)
)
SELECT col_a, col_b, coalesce(sum(seen), 0)::BIGINT AS n, count(DISTINCT x) AS levels_a,
       count(DISTINCT y) AS levels_b,
       sqrt(sum(pow(seen - due, 2) / due) / nullif(n * (least(levels_a, levels_b) - 1), 0))
           AS cramers_v
FROM (SELECT DISTINCT col_a, col_b FROM cells) LEFT JOIN expected USING (col_a, col_b)
GROUP BY col_a, col_b
