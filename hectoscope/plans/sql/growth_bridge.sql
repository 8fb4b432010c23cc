WITH dated AS (
    SELECT id_categoria, id_periodo // 100 AS y, id_cliente, id_sku_venta,
           if(isfinite(liq_um), liq_um, 0) AS volume
    FROM $sales
    WHERE id_categoria IN (1, 3) AND is_month
),
compared AS (
    SELECT id_categoria, y AS sale_year FROM dated
    INTERSECT
    SELECT id_categoria, y + 1 FROM dated
),
lines AS (
    SELECT id_categoria, sale_year, id_cliente,
           bool_or(y < sale_year) AS earlier, bool_or(y = sale_year) AS later,
           sum(if(y < sale_year, volume, 0)) AS before, sum(if(y = sale_year, volume, 0)) AS after
    FROM dated JOIN compared USING (id_categoria)
    WHERE y IN (sale_year - 1, sale_year)
    GROUP BY id_categoria, sale_year, id_cliente, id_sku_venta
),
effects AS (
    SELECT *,
           CASE WHEN id_cliente IS NULL THEN 'no_customer'
                WHEN NOT bool_or(earlier) OVER customer THEN 'new_customer'
                WHEN NOT bool_or(later) OVER customer THEN 'lost_customer'
                WHEN NOT earlier THEN 'added_product'
                WHEN NOT later THEN 'dropped_product'
                WHEN after > before THEN 'increase'
                WHEN after < before THEN 'decrease'
                ELSE 'unchanged' END AS effect
    FROM lines
    WINDOW customer AS (PARTITION BY id_categoria, sale_year, id_cliente)
)
SELECT id_categoria, sale_year, effect, count(*) AS n_lines,
       count(DISTINCT id_cliente) AS n_customers, sum(before) AS volumen_prev, sum(after) AS volumen
FROM effects
GROUP BY ALL
