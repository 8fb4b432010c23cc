WITH counts AS (
    SELECT dataset, col, if(dtype = 'string', text, NULL) AS value_text,
           if(dtype LIKE '%int', TRY_CAST(text AS BIGINT), NULL) AS value_integer,
           if(dtype = 'double', number, NULL) AS value_double, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY dataset, col) AS share
    FROM $dataset_cells
    GROUP BY dataset, col, dtype, text, number
    QUALIFY text IS NOT NULL
),
lists AS (
    SELECT *, 'common' AS kind, row_number() OVER (
        PARTITION BY dataset, col ORDER BY n DESC, value_text, value_integer, value_double) AS rank
    FROM counts
    UNION ALL
    SELECT *, 'smallest', row_number() OVER (
        PARTITION BY dataset, col ORDER BY value_integer, value_double)
    FROM counts WHERE value_text IS NULL
    UNION ALL
    SELECT *, 'largest', row_number() OVER (
        PARTITION BY dataset, col ORDER BY value_integer DESC, value_double DESC)
    FROM counts WHERE value_text IS NULL
)
SELECT dataset, col, kind, rank::INT AS rank, value_text, value_integer, value_double, n, share
FROM lists
WHERE rank <= 10
