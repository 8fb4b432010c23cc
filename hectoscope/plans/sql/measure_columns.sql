SELECT dataset, col, dtype, n_rows, non_null
FROM $column_counts
WHERE dtype <> 'string' AND NOT regexp_matches(lower(col), 'id|codigo|sku|liq_um')
