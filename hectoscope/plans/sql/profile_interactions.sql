WITH paired AS (
    SELECT col, x::DOUBLE AS x, liq_um AS y,
           min(x) OVER pair AS x0, max(x) OVER pair AS x1,
           min(liq_um) OVER pair AS y0, max(liq_um) OVER pair AS y1
    FROM $enrich_monthly
    UNPIVOT (x FOR col IN (indice_gse, n_habitantes, n_ptos_interes, superficie_km2, densidad_hab,
                           uf, dolar, ipc, imacec, tpm, tasa_desempleo))
    WHERE id_categoria = 1 AND isfinite(x) AND isfinite(liq_um)
    WINDOW pair AS (PARTITION BY col)
)
SELECT col, if(x0 = x1, 5, least(9, floor((x - x0) * 10 / (x1 - x0))))::INT AS bin_x,
       if(y0 = y1, 5, least(9, floor((y - y0) * 10 / (y1 - y0))))::INT AS bin_y, count(*) AS n
FROM paired
GROUP BY ALL
