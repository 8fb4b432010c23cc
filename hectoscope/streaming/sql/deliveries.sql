-- Each delivery once, with NaN as null and the number of messages that carried it.
SELECT * REPLACE (if(liq_um::TEXT LIKE '%nan', NULL, liq_um) AS liq_um), count(*) AS messages
FROM venta_entregas
GROUP BY ALL
