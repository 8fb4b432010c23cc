WITH keyed AS (
    SELECT id_categoria, (id_cliente, id_periodo, id_sku_venta) AS sale_key, tipo_mix, liq_um,
           row_number() OVER equal AS copy, count(*) OVER equal AS copies
    FROM $sales
    WHERE id_categoria IN (1, 3) AND id_cliente IS NOT NULL AND id_periodo IS NOT NULL
      AND id_sku_venta IS NOT NULL
    WINDOW equal AS (
        PARTITION BY id_categoria, id_cliente, id_periodo, id_sku_venta, tipo_mix, liq_um
    )
),
remaining AS (
    SELECT id_categoria, list(coalesce(liq_um, 0)) AS volumes, list_sum(volumes) AS net,
           CASE WHEN list_min(volumes) >= 0 THEN 'top_up'
                WHEN abs(net / list_min(volumes)) <= 1e-9 THEN 'reversal'
                ELSE 'correction' END AS cause
    FROM keyed
    WHERE copy = 1
    GROUP BY id_categoria, sale_key
    HAVING count(*) > 1
)
SELECT id_categoria, cause, count(*) AS n_keys, sum(len(volumes) - 1)::BIGINT AS surplus_rows,
       sum(net) AS volumen, 0::DOUBLE AS overstated
FROM remaining
GROUP BY ALL
UNION ALL
SELECT id_categoria, 'double_load', count(DISTINCT sale_key), count(*) FILTER (copy > 1),
       coalesce(sum(liq_um), 0), coalesce(sum(liq_um) FILTER (copy > 1), 0)
FROM keyed
WHERE copies > 1
GROUP BY id_categoria
