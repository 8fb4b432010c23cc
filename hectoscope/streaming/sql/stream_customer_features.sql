WITH aged AS (
    SELECT id_cliente, id_periodo AS period, volumen AS v,
           row_number() OVER (PARTITION BY id_cliente ORDER BY id_periodo DESC) AS age
    FROM $monthly_volume WHERE id_categoria = 1
)
SELECT id_cliente, count(*) AS n_periods, max(period) AS id_periodo,
       sum(v) FILTER (age = 1) AS volumen, sum(v) FILTER (age <= 6) AS volumen_sem,
       volumen_sem - sum(v) FILTER (age BETWEEN 7 AND 12) AS volumen_sem_dif6,
       count(*) FILTER (age <= 12 AND v > 0) AS F_12m
FROM aged
GROUP BY id_cliente
