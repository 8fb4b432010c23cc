WITH centred AS (
    SELECT dataset, col, x, x - avg(x) OVER (PARTITION BY dataset, col) AS d FROM $dataset_cells
)
SELECT dataset, col, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
       max(x) AS max,
       if(count(x) > 2 AND min(x) = max(x), 0, skewness(d)) AS skew,
       if(count(x) > 3 AND min(x) = max(x), 0, kurtosis(d)) AS kurtosis
FROM $dataset_columns LEFT JOIN centred USING (dataset, col)
WHERE dtype <> 'string'
GROUP BY ALL
