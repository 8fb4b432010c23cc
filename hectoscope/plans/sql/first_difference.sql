SELECT id_cliente, id_periodo, volumen_dif1 FROM $beer_panel
