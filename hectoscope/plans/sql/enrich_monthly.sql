WITH facts AS (SELECT * RENAME (volumen AS liq_um) FROM $monthly_volume)
SELECT * FROM $with_context
