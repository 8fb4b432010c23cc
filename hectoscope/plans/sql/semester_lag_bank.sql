SELECT id_cliente, id_periodo, ar0, ar1, ar2, ar3 FROM $beer_panel
