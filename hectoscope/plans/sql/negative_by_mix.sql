SELECT tipo_mix, sum(liq_um) AS suma_liq_um, -max(abs(liq_um)) AS max_liq_um,
       -min(abs(liq_um)) AS min_liq_um, count(*) AS n_registros
FROM $negative_rows
WHERE tipo_mix IS NOT NULL
GROUP BY tipo_mix
