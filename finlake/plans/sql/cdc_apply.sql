-- Current customer rows from the change feed: the last event per code decides.
WITH once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_seq ORDER BY changed_at) AS copy FROM customer_cdc) WHERE copy = 1
), last AS (
    SELECT *, row_number() OVER (PARTITION BY codigo ORDER BY changed_at DESC, change_seq DESC) AS rn FROM once
)
SELECT codigo, nome, cpf_cnpj, cidade, uf, email, changed_at
FROM last WHERE rn = 1 AND upper(trim(op)) <> 'D'
