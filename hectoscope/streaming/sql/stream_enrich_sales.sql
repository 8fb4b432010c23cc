WITH facts AS (
    SELECT * EXCLUDE (emitido_en, messages) FROM $deliveries WHERE id_categoria IN (1, 3)
)
SELECT * FROM $with_context
