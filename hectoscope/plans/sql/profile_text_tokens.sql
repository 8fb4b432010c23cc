WITH texts AS (FROM $dataset_cells WHERE dtype = 'string'),
tokens AS (
    SELECT dataset, col, 'word' AS kind, unnest(regexp_split_to_array(text, '[ \t\r\n]')) AS token
    FROM texts
    UNION ALL
    SELECT dataset, col, 'character', unnest(regexp_extract_all(text, '(?s).')) FROM texts
)
SELECT dataset, col, kind,
       row_number() OVER (PARTITION BY dataset, col, kind ORDER BY n DESC, token)::INT AS rank,
       token, n
FROM (SELECT *, count(*) AS n FROM tokens WHERE token <> '' GROUP BY ALL)
QUALIFY rank <= 10
