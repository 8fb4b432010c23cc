WITH volumes AS (
    SELECT struct_pack(id_categoria, id_cliente, tipo_mix) AS series, id_periodo,
           coalesce(sum(liq_um), 0) AS volumen
    FROM $sales
    WHERE id_categoria IN (1, 3) AND id_cliente IS NOT NULL AND tipo_mix IS NOT NULL
      AND id_periodo IS NOT NULL
    GROUP BY ALL
)
SELECT unnest(series), * EXCLUDE series FROM $series_features
