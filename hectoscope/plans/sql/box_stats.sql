WITH samples AS (SELECT [tabla, col] AS grp, x FROM $measure_values)
SELECT grp[1] AS tabla, grp[2] AS col, * EXCLUDE grp FROM $box_figures
