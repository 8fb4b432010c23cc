WITH buyers AS (
    SELECT id_categoria, id_periodo // 100 AS sale_year, id_cliente, sum(liq_um) AS v
    FROM $sales
    WHERE id_categoria IN (1, 3) AND id_cliente IS NOT NULL AND is_month
    GROUP BY ALL HAVING v > 0 AND isfinite(v)
),
lorenz AS (
    SELECT *, count(*) OVER market AS n, row_number() OVER (market ORDER BY v DESC) AS place,
           v / sum(v) OVER market AS share,
           sum(v) OVER (market ORDER BY v ROWS UNBOUNDED PRECEDING) / sum(v) OVER market AS height
    FROM buyers
    WINDOW market AS (PARTITION BY id_categoria, sale_year)
)
SELECT id_categoria, sale_year, count(*) AS n_customers, sum(v) AS volumen,
       1 - 2 * avg(height - share / 2) AS gini, max(share) AS largest_share,
       sum(share) FILTER (place <= ceil(n / 100)) AS top_1_pct_share,
       sum(share) FILTER (place <= ceil(n / 10)) AS top_10_pct_share
FROM lorenz
GROUP BY ALL
