SELECT id_cliente, id_periodo, volumen_sem_ar1, volumen_sem_ar2 FROM $beer_panel
