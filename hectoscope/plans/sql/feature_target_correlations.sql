WITH paired AS (
    SELECT col_a, 'target' AS col_b, x::DOUBLE AS x, volumen_sem_dif6_fut AS y, x AS kx, y AS ky
    FROM $beer_panel
    UNPIVOT INCLUDE NULLS (x FOR col_a IN (
        volumen, volumen_sem, volumen_sem_ar1, volumen_sem_ar2, volumen_dif1, ar_mes0, ar_mes1,
        ar_mes2, ar_mes3, ar0, ar1, ar2, ar3, compra, F_12m))
)
SELECT col_a AS feature, n, pearson, spearman FROM $pair_correlations
