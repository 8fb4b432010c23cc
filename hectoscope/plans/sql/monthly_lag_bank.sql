SELECT id_cliente, id_periodo, ar_mes0, ar_mes1, ar_mes2, ar_mes3 FROM $beer_panel
