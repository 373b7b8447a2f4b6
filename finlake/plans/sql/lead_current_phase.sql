-- Current phase of every lead: the phase that started last, ties to the larger id.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY idLead ORDER BY dataInicio DESC, idFaseOportunidade DESC) AS rn
    FROM opportunity_phase
), named AS (
    SELECT *, nfc_normalize(trim(situacao)) AS cleaned FROM ranked WHERE rn = 1
)
SELECT idLead,
       CASE lower(cleaned)
           WHEN 'prospecção' THEN 'Prospecção' WHEN 'qualificação' THEN 'Qualificação' WHEN 'proposta' THEN 'Proposta'
           WHEN 'negociação' THEN 'Negociação' WHEN 'ganho' THEN 'Ganho' WHEN 'perdido' THEN 'Perdido' ELSE cleaned END AS phase,
       dataInicio AS since, dataFinal IS NULL AS open, idUsuario
FROM named
