SELECT id_cliente, id_periodo, volumen, volumen_sem FROM $beer_panel
