WITH budgets AS (
    SELECT dataset, greatest(1, 200 // count(*)) AS budget
    FROM $dataset_columns WHERE dtype <> 'string' GROUP BY dataset
)
SELECT dataset, col,
       row_number() OVER (PARTITION BY dataset, col ORDER BY label NULLS LAST, x)::INT AS position,
       label::TEXT AS index, x AS value
FROM $fenced_cells JOIN budgets USING (dataset)
WHERE x < lower OR x > upper
QUALIFY position <= budget
