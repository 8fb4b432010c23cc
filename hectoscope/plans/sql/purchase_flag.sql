SELECT id_cliente, id_periodo, volumen, compra FROM $beer_panel
