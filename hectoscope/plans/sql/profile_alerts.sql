WITH counts AS (FROM $column_counts),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM $dataset_rows),
numbers AS (
    SELECT dataset, id, col, TRY_CAST(cells[position] AS DOUBLE) AS x
    FROM numbered JOIN counts USING (dataset)
    WHERE dtype <> 'string' AND isfinite(x)
),
correlations AS (
    SELECT dataset, a.col, abs(corr(a.x, b.x)) AS strength
    FROM numbers a JOIN numbers b USING (dataset, id)
    WHERE a.col <> b.col
    GROUP BY dataset, a.col, b.col
    HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
)
SELECT dataset, col, 'constant' AS alert, 1::DOUBLE AS value FROM counts WHERE nunique = 1
UNION ALL
SELECT dataset, col, 'unique', nunique FROM counts WHERE nunique = n_rows AND nunique >= 2
UNION ALL
SELECT dataset, col, 'high_cardinality', nunique FROM counts WHERE dtype = 'string' AND nunique > 50
UNION ALL
SELECT dataset, col, 'missing', (n_rows - non_null) / nullif(n_rows, 0) AS value
FROM counts WHERE value > 0.01
UNION ALL
SELECT dataset, col, 'zeros', count(*) / n_rows AS value
FROM numbers JOIN counts USING (dataset, col)
WHERE x = 0 GROUP BY dataset, col, n_rows HAVING value > 0.01
UNION ALL
SELECT dataset, col, 'skewed', skew FROM $univariate_report WHERE abs(skew) > 20
UNION ALL
SELECT dataset, col, 'high_correlation', max(strength) AS value
FROM correlations GROUP BY dataset, col HAVING value > 0.9
UNION ALL
SELECT dataset, NULL, 'duplicates', duplicate_rows FROM $profile_overview WHERE duplicate_rows > 0
