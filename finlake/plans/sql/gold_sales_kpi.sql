-- Daily revenue and number of sales from the latest version of each invoice
-- that is not cancelled and has an invoice date.
WITH parsed AS (
    SELECT response_id, fetched_at, body,
           CASE WHEN ok AND body IS NOT NULL AND json_valid(body) THEN
               json_type(body) = 'OBJECT' AND coalesce(json_extract(body, '$.Success') <> 'false'::JSON, true)
           ELSE false END AS succeeded
    FROM api_responses WHERE endpoint = 'consultar_faturas'
), envelopes AS (
    SELECT response_id, fetched_at,
           CASE json_type(body, '$.Data')
               WHEN 'ARRAY' THEN json_extract(body, '$.Data[*]')
               WHEN 'OBJECT' THEN [json_extract(body, '$.Data')]
               ELSE [] END AS records
    FROM parsed WHERE succeeded
), records AS (
    SELECT response_id, fetched_at, generate_subscripts(records, 1) AS position, unnest(records) AS record FROM envelopes
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY trim(json_extract_string(record, '$.CodigoEmpresa')), trim(json_extract_string(record, '$.NumeroFatura'))
            ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn
        FROM records
    ) WHERE rn = 1
), invoices AS (
    SELECT CAST(try_strptime(json_extract_string(record, '$.DataFatura'), '%d/%m/%Y') AS DATE) AS data_ref,
           json_type(record, '$.ValorTotal') AS kind, json_extract_string(record, '$.ValorTotal') AS amount_text,
           lower(trim(json_extract_string(record, '$.Situacao'))) AS situacao
    FROM latest
), amounts AS (
    SELECT data_ref, CASE
        WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(amount_text AS DECIMAL(18,2))
        WHEN kind = 'VARCHAR' AND regexp_full_match(amount_text, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(amount_text AS DECIMAL(18,2))
        WHEN kind = 'VARCHAR' AND regexp_full_match(amount_text, '[+-]?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+),[0-9]+')
            THEN TRY_CAST(replace(replace(amount_text, '.', ''), ',', '.') AS DECIMAL(18,2))
    END AS amount
    FROM invoices WHERE situacao IS DISTINCT FROM 'cancelada' AND data_ref IS NOT NULL
)
SELECT data_ref, CAST(sum(coalesce(amount, 0)) AS DOUBLE) AS receita_total, count(*) AS quantidade_vendas
FROM amounts GROUP BY data_ref
