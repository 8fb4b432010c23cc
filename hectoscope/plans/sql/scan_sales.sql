SELECT * EXCLUDE (row_id, is_month) FROM $sales WHERE id_categoria = 1
