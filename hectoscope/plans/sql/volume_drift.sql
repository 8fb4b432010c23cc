WITH volumes AS (
    SELECT id_categoria, tipo_mix, id_periodo // 100 AS sale_year, liq_um AS x
    FROM $sales
    WHERE id_categoria IN (1, 3) AND tipo_mix IS NOT NULL AND is_month AND isfinite(liq_um)
),
sides AS (
    SELECT *, true AS now FROM volumes
    UNION ALL
    SELECT * REPLACE (sale_year + 1 AS sale_year), false FROM volumes
),
counts AS (
    SELECT * EXCLUDE now, count(*) FILTER (now) AS this, count(*) FILTER (NOT now) AS last
    FROM sides GROUP BY ALL
),
fractions AS (
    SELECT *, sum(this) OVER up_to / sum(this) OVER both_years
            - sum(last) OVER up_to / sum(last) OVER both_years AS gap
    FROM counts
    WINDOW both_years AS (PARTITION BY id_categoria, tipo_mix, sale_year),
           up_to AS (PARTITION BY id_categoria, tipo_mix, sale_year ORDER BY x)
)
SELECT id_categoria, tipo_mix, sale_year, sum(this)::BIGINT AS n, sum(last)::BIGINT AS n_prev,
       max(abs(gap)) AS ks_distance, sum(x * this) / n - sum(x * last) / n_prev AS mean_change
FROM fractions
GROUP BY id_categoria, tipo_mix, sale_year
HAVING n > 0 AND n_prev > 0
