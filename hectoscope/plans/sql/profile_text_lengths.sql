SELECT dataset, col, count(text) AS n, count(*) FILTER (text = '') AS n_empty,
       min(length(text))::INT AS min_length, max(length(text))::INT AS max_length,
       avg(length(text)) AS mean_length, median(length(text))::DOUBLE AS median_length
FROM $dataset_columns LEFT JOIN $dataset_cells USING (dataset, col, dtype)
WHERE dtype = 'string'
GROUP BY ALL
