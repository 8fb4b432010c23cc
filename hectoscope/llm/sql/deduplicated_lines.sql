WITH split AS (
    SELECT row_number() OVER () AS document, doc_id, string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
),
lines AS MATERIALIZED (
    SELECT
        *,
        translate(
            trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS line_key
    FROM (
        SELECT document, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM split
    )
),
common AS (
    SELECT line_key, max(doc_id) AS keeper, true AS is_common
    FROM (SELECT DISTINCT line_key, doc_id FROM lines WHERE length(line_key) >= 40)
    GROUP BY line_key
    HAVING count(*) >= 5
),
judged AS (
    SELECT lines.*, is_common IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM lines LEFT JOIN common USING (line_key)
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY document, doc_id
