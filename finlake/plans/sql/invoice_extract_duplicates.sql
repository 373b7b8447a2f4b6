-- Invoice numbers extracted more than once and how much their copies disagree.
SELECT num_fatura, count(*) AS extractions, count(DISTINCT valorFatura) AS distinct_values,
       min(dataExtracao) AS first_extracted, max(dataExtracao) AS last_extracted, count(DISTINCT idCliente) AS clients
FROM invoice_extract GROUP BY num_fatura HAVING count(*) > 1
