-- Clients holding at least 1% of the invoice extract's rows, counted exactly.
SELECT idCliente, count(*) AS approx_rows
FROM invoice_extract GROUP BY idCliente
HAVING count(*) >= 0.01 * (SELECT count(*) FROM invoice_extract)
