-- One row per cell of the five datasets: its text, its number, and that number x if it is finite.
SELECT dataset, col, dtype, label, text,
       if(dtype <> 'string', TRY_CAST(text AS DOUBLE), NULL) AS number,
       if(isfinite(number), number, NULL) AS x
FROM (SELECT dataset, label, unnest(cells) AS text, generate_subscripts(cells, 1) AS position
      FROM $dataset_rows)
JOIN $dataset_columns USING (dataset, position)
