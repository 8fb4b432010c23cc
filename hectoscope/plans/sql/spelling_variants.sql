WITH spellings AS (
    SELECT dataset, col, text AS spelling, count(*) AS n,
           regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g') AS trimmed,
           lower(nfc_normalize(trimmed)) AS meaning
    FROM $dataset_cells
    WHERE dtype = 'string' AND text IS NOT NULL
    GROUP BY dataset, col, text
)
SELECT dataset, col, spelling, n, first(spelling) OVER same AS usual, first(n) OVER same AS n_usual
FROM spellings
WINDOW same AS (PARTITION BY dataset, col, meaning ORDER BY n DESC, spelling)
QUALIFY spelling <> usual
