WITH steps AS (
    SELECT *, coalesce(month - lag(month) OVER w - 1, 0) AS gap,
           month - first(month) OVER (w ROWS 5 PRECEDING) AS reach
    FROM $beer_months WINDOW w AS (PARTITION BY id_cliente ORDER BY month)
)
SELECT id_cliente, min(id_periodo) AS first_period, max(id_periodo) AS last_period,
       count(*) AS n_observed, max(month) - min(month) + 1 - count(*) AS n_missing,
       count(*) FILTER (gap > 0) AS n_gaps, max(gap)::BIGINT AS longest_gap,
       count(*) FILTER (reach > 5) AS n_stretched
FROM steps
GROUP BY id_cliente
