SELECT * FROM venta_historica WHERE tipo_mix = 'GASEOSAS' AND liq_um > 0 AND liq_um < 10
