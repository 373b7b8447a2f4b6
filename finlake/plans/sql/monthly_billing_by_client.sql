-- Billed amount and invoice count per client and reference month: processed
-- rows only, one version per invoice number (latest extraction, then id).
WITH processed AS (
    SELECT *, row_number() OVER (PARTITION BY num_fatura ORDER BY dataExtracao DESC, idFaturaBruta DESC) AS rn
    FROM invoice_extract
    WHERE upper(trim(situacao)) = 'PROCESSADA'
)
SELECT idCliente, mesReferencia, count(*) AS invoices,
       sum(CASE WHEN regexp_full_match(valorFatura, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(valorFatura AS DECIMAL(38,10)) END) AS billed
FROM processed WHERE rn = 1
GROUP BY idCliente, mesReferencia
