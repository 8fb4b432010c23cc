SELECT row_id, tipo_mix, liq_um FROM $filter_mix_range
