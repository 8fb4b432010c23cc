WITH sold AS (SELECT * EXCLUDE is_month FROM $sales WHERE id_categoria IN (1, 3)),
repeats AS (
    SELECT min(row_id) AS row_id, * EXCLUDE row_id, count(*) AS n
    FROM sold GROUP BY ALL HAVING n > 1
),
lists AS (
    SELECT 'first' AS kind, row_number() OVER (PARTITION BY id_categoria ORDER BY row_id) AS rank,
           *, 1 AS n
    FROM sold
    UNION ALL
    SELECT 'last', row_number() OVER (PARTITION BY id_categoria ORDER BY row_id DESC), *, 1
    FROM sold
    UNION ALL
    SELECT 'repeated', row_number() OVER (PARTITION BY id_categoria ORDER BY n DESC, row_id), *
    FROM repeats
)
SELECT if(id_categoria = 1, 'ventas_cervezas', 'ventas_analcoholicos') AS dataset,
       * REPLACE (rank::INT AS rank)
FROM lists
WHERE rank <= 10
