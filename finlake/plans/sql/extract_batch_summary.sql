-- Quality of each download batch of the invoice extract.
SELECT idFaturaDownload, count(*) AS rows,
       count(*) FILTER (WHERE upper(trim(situacao)) = 'PROCESSADA') AS processed,
       count(*) FILTER (WHERE upper(trim(situacao)) = 'ERRO') AS errors,
       count(*) FILTER (WHERE valorFatura IS NULL OR NOT regexp_full_match(valorFatura, '[+-]?[0-9]+(\.[0-9]+)?')) AS bad_amount,
       count(*) FILTER (WHERE try_strptime(dataVencimento, '%Y-%m-%d %H:%M:%S') IS NULL
                         OR NOT regexp_full_match(dataVencimento, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')) AS bad_due,
       min(dataExtracao) AS first_extracted, max(dataExtracao) AS last_extracted
FROM invoice_extract GROUP BY idFaturaDownload
