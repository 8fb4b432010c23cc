SELECT id_cliente, id_periodo, volumen_sem_fut FROM $beer_panel
