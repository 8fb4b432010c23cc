SELECT * FROM venta_historica WHERE liq_um < 0
