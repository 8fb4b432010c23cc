SELECT dataset, count(*) FILTER (liq_um < 0) AS n_negative,
       min(liq_um) AS min_liq_um, max(liq_um) AS max_liq_um
FROM (VALUES ('ventas_cervezas', 1), ('ventas_analcoholicos', 3)) d(dataset, id_categoria)
LEFT JOIN $sales USING (id_categoria)
GROUP BY dataset
