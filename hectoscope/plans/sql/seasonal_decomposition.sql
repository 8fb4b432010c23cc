WITH months AS (SELECT *, id_periodo // 100 * 12 + id_periodo % 100 AS month FROM $family_months),
trended AS (
    SELECT id_categoria, tipo_mix, m.id_periodo, m.volumen,
           if(count(*) = 13,
              sum(near.volumen * if(abs(near.month - m.month) = 6, 0.5, 1)) / 12, NULL) AS trend
    FROM months m JOIN months near USING (id_categoria, tipo_mix)
    WHERE abs(near.month - m.month) <= 6
    GROUP BY ALL
),
indexed AS (
    SELECT *, avg(volumen / trend) FILTER (trend > 0)
                  OVER (PARTITION BY id_categoria, tipo_mix, id_periodo % 100) AS seasonal_index
    FROM trended
)
SELECT *, if(seasonal_index > 0, volumen / seasonal_index, NULL) AS adjusted FROM indexed
