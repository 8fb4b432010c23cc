WITH months AS (
    SELECT *, sum(volumen) OVER (PARTITION BY id_categoria, id_periodo) AS market
    FROM $family_months
)
SELECT m.* EXCLUDE market, if(m.market > 0, m.volumen / m.market, NULL) AS share,
       p.volumen AS volumen_prev_year,
       if(p.volumen > 0, (m.volumen - p.volumen) / p.volumen, NULL) AS growth
FROM months m
LEFT JOIN months p ON p.id_categoria = m.id_categoria AND p.tipo_mix = m.tipo_mix
                  AND p.id_periodo = m.id_periodo - 100
