WITH dated AS (
    SELECT *, emitido_en::DATE AS issue_date,
           id_periodo BETWEEN 190001 AND 209912 AND id_periodo % 100 BETWEEN 1 AND 12 AS is_month,
           (year(emitido_en) - id_periodo // 100) * 12 + month(emitido_en) - id_periodo % 100 AS age
    FROM $deliveries
)
SELECT issue_date, sum(messages)::BIGINT AS n_messages, count(*) AS n_deliveries,
       count(*) FILTER (liq_um < 0) AS n_negative,
       count(*) FILTER (liq_um IS NULL) AS n_missing_volume,
       count(*) FILTER (id_cliente IS NULL OR id_periodo IS NULL OR id_sku_venta IS NULL)
           AS n_missing_key,
       count(*) FILTER (NOT is_month) AS n_invalid_period,
       count(*) FILTER (is_month AND age >= 2) AS n_late
FROM dated
GROUP BY issue_date
