-- The enriched monthly beer sales, one row per numeric cell of row id. x is null unless finite, and
-- sort_key also parts ids that are the same double.
SELECT id, segmento, canal, descr_flag_patente, col,
       if(isfinite(text::DOUBLE), text::DOUBLE, NULL) AS x,
       (x, coalesce(TRY_CAST(text AS BIGINT), 0)) AS sort_key
FROM (SELECT row_number() OVER () AS id, COLUMNS(* EXCLUDE id_categoria)::TEXT
      FROM $enrich_monthly
      WHERE id_categoria = 1)
UNPIVOT INCLUDE NULLS (
    text FOR col IN (COLUMNS(* EXCLUDE (id, segmento, canal, descr_flag_patente))))
