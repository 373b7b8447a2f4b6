-- The first ten raw invoices by id.
SELECT * FROM invoice_extract ORDER BY idFaturaBruta LIMIT 10
