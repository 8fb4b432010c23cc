WITH centred AS (
    SELECT dataset, col, true AS present, number, x,
           abs(x - median(x) OVER (PARTITION BY dataset, col)) AS distance
    FROM $dataset_cells
)
SELECT dataset, col, count(x) AS n, count(present) - count(number) AS n_missing,
       count(*) FILTER (isinf(number)) AS n_infinite, count(*) FILTER (x = 0) AS n_zeros,
       count(*) FILTER (x < 0) AS n_negative, sum(x) AS total, avg(x) AS mean,
       var_samp(x) AS variance, stddev_samp(x) / nullif(avg(x), 0) AS cv,
       max(x) - min(x) AS value_range, quantile_cont(x, 0.05) AS p5, median(x) AS median,
       quantile_cont(x, 0.95) AS p95, median(distance) AS mad
FROM $dataset_columns LEFT JOIN centred USING (dataset, col)
WHERE dtype <> 'string'
GROUP BY ALL
