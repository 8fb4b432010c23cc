-- The feature table, with the current versions standing in for the history.
WITH venta_historica AS (FROM $sales_upsert)
SELECT * FROM $feature_table
