SELECT id_cliente, id_periodo, volumen_sem_dif6 FROM $beer_panel
