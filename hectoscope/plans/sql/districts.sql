-- The districts with NaN as null.
SELECT * REPLACE (if(indice_gse::TEXT LIKE '%nan', NULL, indice_gse) AS indice_gse,
                  if(superficie_km2::TEXT LIKE '%nan', NULL, superficie_km2) AS superficie_km2,
                  if(densidad_hab::TEXT LIKE '%nan', NULL, densidad_hab) AS densidad_hab)
FROM info_distritos
