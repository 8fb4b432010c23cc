WITH periods AS (
    SELECT 'venta_historica' AS tabla, id_periodo FROM venta_historica
    UNION ALL
    SELECT 'venta_entregas', id_periodo FROM venta_entregas
),
times AS (
    SELECT tabla, 'periodo' AS col,
           if(id_periodo BETWEEN 190001 AND 209912, try_strptime(id_periodo || '-1', '%Y%m-%d'), NULL)
               AS time
    FROM periods
    UNION ALL
    SELECT 'venta_entregas', 'emitido_en', emitido_en FROM venta_entregas
),
figures AS (
    SELECT tabla, col, count(time) AS n, count(*) - count(time) AS n_missing,
           count(DISTINCT time) AS nunique, min(time) AS min, quantile_cont(time, 0.25) AS q1,
           quantile_cont(time, 0.5) AS median, quantile_cont(time, 0.75) AS q3, max(time) AS max,
           min(time) + to_microseconds(
               ((sum(epoch_us(time)) - n::HUGEINT * epoch_us(min(time))) // n)::BIGINT
           ) AS mean
    FROM times
    GROUP BY tabla, col
)
SELECT tabla, col, n, n_missing, nunique,
       strftime(COLUMNS('^(min|q1|median|q3|max|mean)\z'), '%Y-%m-%d %H:%M:%S')
FROM figures
