SELECT tipo_mix, min(x) AS min_liq_um, max(x) AS max_liq_um,
       round(avg(x)::DECIMAL(38, 10), 2)::DOUBLE AS avg_liq_um,
       round(stddev_samp(x)::DECIMAL(38, 10), 2)::DOUBLE AS stddev_liq_um,
       first(x ORDER BY copies DESC, x) AS mode_liq_um, median(x) AS median_liq_um
FROM (SELECT tipo_mix, liq_um AS x, count(*) OVER (PARTITION BY tipo_mix, liq_um) AS copies
      FROM $sales WHERE liq_um > 0 AND isfinite(liq_um))
GROUP BY tipo_mix
ORDER BY tipo_mix NULLS LAST
