-- The ten clients with the largest billed total of processed invoices.
WITH processed AS (
    SELECT *, row_number() OVER (PARTITION BY num_fatura ORDER BY dataExtracao DESC, idFaturaBruta DESC) AS rn
    FROM invoice_extract
    WHERE upper(trim(situacao)) = 'PROCESSADA'
), per_client AS (
    SELECT idCliente,
           coalesce(sum(CASE WHEN regexp_full_match(valorFatura, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(valorFatura AS DECIMAL(38,10)) END), 0) AS billed
    FROM processed WHERE rn = 1 GROUP BY idCliente
)
SELECT CAST(row_number() OVER (ORDER BY billed DESC, idCliente) AS INTEGER) AS rank, idCliente, CAST(billed AS DECIMAL(38,10)) AS billed
FROM per_client ORDER BY billed DESC, idCliente LIMIT 10
