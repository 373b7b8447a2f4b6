-- Non-blank declared values of the invoice extract that fail their cast.
SELECT idFaturaBruta, 'valorFatura' AS column_name, valorFatura AS raw_value
FROM invoice_extract
WHERE valorFatura IS NOT NULL AND trim(valorFatura) <> '' AND NOT regexp_full_match(valorFatura, '[+-]?[0-9]+(\.[0-9]+)?')
UNION ALL
SELECT idFaturaBruta, 'dataVencimento', dataVencimento
FROM invoice_extract
WHERE dataVencimento IS NOT NULL AND trim(dataVencimento) <> ''
  AND NOT (regexp_full_match(dataVencimento, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(dataVencimento, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
  AND NOT (regexp_full_match(dataVencimento, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dataVencimento, '%Y-%m-%d') IS NOT NULL)
