WITH facts AS (SELECT * EXCLUDE is_month FROM $sales WHERE id_categoria IN (1, 3))
SELECT * FROM $with_context
