SELECT id_cliente, id_periodo, volumen_dif1_dif12 FROM $beer_panel
