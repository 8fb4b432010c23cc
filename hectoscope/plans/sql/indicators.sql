-- The economic indicators with NaN as null.
SELECT id_periodo,
       if(COLUMNS(* EXCLUDE id_periodo)::TEXT LIKE '%nan', NULL, COLUMNS(* EXCLUDE id_periodo))
FROM datos_macro
