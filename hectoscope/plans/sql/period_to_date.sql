SELECT id_periodo,
       if(is_month, try_strptime(id_periodo::TEXT, '%Y%m')::DATE, NULL) AS periodo,
       CASE is_month WHEN true THEN 'valid' WHEN false THEN 'invalid' ELSE 'missing' END AS status,
       count(*) AS n_rows
FROM $sales
GROUP BY ALL
