WITH flags AS (
    SELECT if(id_categoria = 1, 'df_full_cervezas', 'df_full_analcoholicos') AS dataset,
           COLUMNS(* EXCLUDE row_id) IS NULL
    FROM $enrich_sales
),
patterns AS (
    SELECT row_number() OVER () AS id, n_rows / sum(n_rows) OVER (PARTITION BY dataset) AS share, *
    FROM (SELECT *, count(*) AS n_rows FROM flags GROUP BY ALL)
)
SELECT dataset, coalesce(string_agg(col, ',' ORDER BY col) FILTER (missing), '') AS pattern,
       (count(*) FILTER (missing))::INT AS n_missing_columns, n_rows, share
FROM patterns UNPIVOT (missing FOR col IN (COLUMNS(* EXCLUDE (id, share, dataset, n_rows))))
GROUP BY id, dataset, n_rows, share
