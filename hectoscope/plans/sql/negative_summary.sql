SELECT count(*) FILTER (liq_um < 0) AS n_negative,
       round_even(10000 * n_negative / nullif(count(*), 0), 0) / 100 AS pct_negative,
       coalesce(sum(liq_um) FILTER (liq_um < 0), 0) AS sum_negative
FROM venta_historica
