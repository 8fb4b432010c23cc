-- The features of a table volumes(series, id_periodo, volumen), which the caller defines.
WITH sums AS (
    SELECT series, id_periodo, volumen, row_number() OVER w AS nth, (volumen > 0)::BIGINT AS compra,
           sum(volumen) OVER (w ROWS 5 PRECEDING) AS s, volumen - lag(volumen) OVER w AS step
    FROM volumes WINDOW w AS (PARTITION BY series ORDER BY id_periodo)
),
differences AS (
    SELECT *, step - lag(step, 12) OVER w AS m, s - lag(s, 6) OVER w AS d,
           sum(compra) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS remaining
    FROM sums WINDOW w AS (PARTITION BY series ORDER BY id_periodo)
)
SELECT series, id_periodo, volumen, s AS volumen_sem,
       lag(s, 6) OVER w AS volumen_sem_ar1, lag(s, 12) OVER w AS volumen_sem_ar2,
       lead(s, 6) OVER w AS volumen_sem_fut,
       step AS volumen_dif1, m AS volumen_dif1_dif12, d AS volumen_sem_dif6,
       m AS ar_mes0, d AS ar0,
       lag(m, 1) OVER w AS ar_mes1, lag(d, 6) OVER w AS ar1,
       lag(m, 2) OVER w AS ar_mes2, lag(d, 12) OVER w AS ar2,
       lag(m, 3) OVER w AS ar_mes3, lag(d, 18) OVER w AS ar3,
       lead(d, 6) OVER w AS volumen_sem_dif6_fut,
       compra, (sum(compra) OVER (w ROWS 11 PRECEDING))::BIGINT AS F_12m,
       if(nth - max(nth) FILTER (compra = 1) OVER w <= 12,
          min(remaining) FILTER (compra = 1) OVER w, 12)::BIGINT AS R
FROM differences WINDOW w AS (PARTITION BY series ORDER BY id_periodo)
