SELECT id_cliente, id_periodo, F_12m FROM $beer_panel
