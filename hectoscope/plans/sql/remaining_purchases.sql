SELECT id_cliente, id_periodo, R FROM $beer_panel
