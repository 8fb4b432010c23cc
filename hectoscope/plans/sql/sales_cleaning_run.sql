WITH spellings AS (
    SELECT tipo_mix AS spelling, count(*) AS n,
           regexp_replace(tipo_mix, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g') AS trimmed
    FROM venta_historica
    GROUP BY tipo_mix
),
usual AS (
    SELECT spelling, first(spelling) OVER same AS usual
    FROM spellings
    WINDOW same AS (PARTITION BY lower(nfc_normalize(trimmed)) ORDER BY n DESC, spelling)
),
numbered AS (
    SELECT *, if(isfinite(liq_um), liq_um, 0) AS volume, row_number() OVER equal = 1 AS kept
    FROM $sales
    WINDOW equal AS (
        PARTITION BY id_categoria, id_cliente, id_periodo, id_sku_venta, tipo_mix, liq_um
    )
)
SELECT id_categoria, id_periodo, usual AS tipo_mix, count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (kept AND usual <> spelling) AS n_respelled,
       count(*) FILTER (NOT kept) AS n_dropped,
       sum(if(kept, volume, 0)) AS volumen_kept, sum(if(kept, 0, volume)) AS volumen_dropped
FROM numbered LEFT JOIN usual ON tipo_mix = spelling
GROUP BY id_categoria, id_periodo, usual
