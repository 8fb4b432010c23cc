SELECT id_cliente, id_periodo, volumen_sem_dif6_fut FROM $beer_panel
