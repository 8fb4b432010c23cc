-- Box-plot figures per grp of a table samples(grp, x), which the caller defines.
WITH boxes AS (
    SELECT grp, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
    FROM samples GROUP BY grp
)
SELECT grp, count(*) AS n, q1, median, q3,
       least(q1, min(x) FILTER (x >= lower)) AS whisker_low,
       greatest(q3, max(x) FILTER (x <= upper)) AS whisker_high,
       count(*) FILTER (x < lower OR x > upper) AS n_outliers
FROM samples JOIN boxes USING (grp)
GROUP BY grp, q1, median, q3
