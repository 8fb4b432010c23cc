SELECT * EXCLUDE (volumen_sem_fut, volumen_sem_dif6_fut, R)
FROM $beer_panel
WHERE id_periodo <= 202406
QUALIFY id_periodo = max(id_periodo) OVER (PARTITION BY id_cliente)
