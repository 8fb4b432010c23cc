WITH samples AS (SELECT tipo_mix AS grp, liq_um AS x FROM $sales WHERE isfinite(liq_um))
SELECT * RENAME (grp AS tipo_mix) FROM $box_figures
