WITH patterns AS (
    SELECT *, sum(n_rows) OVER (PARTITION BY dataset)::DOUBLE AS total
    FROM $profile_missing_patterns
),
absences AS (
    SELECT *, unnest(string_split(pattern, ',')) AS col FROM patterns WHERE pattern <> ''
),
rates AS (
    SELECT dataset, col, total, sum(n_rows) / total AS p
    FROM absences GROUP BY dataset, col, total HAVING p < 1
),
together AS (
    SELECT dataset, a.col AS col_a, b.col AS col_b, sum(a.n_rows) AS n
    FROM absences a JOIN absences b USING (dataset, pattern) GROUP BY ALL
)
SELECT a.dataset, a.col AS col_a, b.col AS col_b, coalesce(n, 0)::BIGINT AS n_both,
       (n_both / a.total - a.p * b.p) / sqrt(a.p * (1 - a.p) * b.p * (1 - b.p)) AS correlation
FROM rates a JOIN rates b ON a.dataset = b.dataset AND a.col < b.col
LEFT JOIN together t ON t.dataset = a.dataset AND t.col_a = a.col AND t.col_b = b.col
