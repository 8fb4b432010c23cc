-- The beer features per customer and period, before any join.
WITH volumes AS (SELECT *, id_cliente AS series FROM $monthly_volume WHERE id_categoria = 1)
SELECT * RENAME (series AS id_cliente) FROM $series_features
