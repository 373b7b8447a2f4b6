-- Pairs of phases of one lead whose intervals overlap.
WITH valid AS (
    SELECT * FROM opportunity_phase WHERE dataFinal IS NULL OR dataFinal >= dataInicio
)
SELECT a.idLead, a.idFaseOportunidade AS id_a, b.idFaseOportunidade AS id_b, greatest(a.dataInicio, b.dataInicio) AS overlap_start
FROM valid a JOIN valid b
  ON a.idLead = b.idLead AND a.idFaseOportunidade < b.idFaseOportunidade
 AND (b.dataFinal IS NULL OR a.dataInicio < b.dataFinal)
 AND (a.dataFinal IS NULL OR b.dataInicio < a.dataFinal)
