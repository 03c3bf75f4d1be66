SELECT estacao, risco_classe, count(*) AS registros,
  (count(*) * 2000 + sum(count(*)) OVER (PARTITION BY estacao)) // (2 * sum(count(*)) OVER (PARTITION BY estacao)) / 10.0 AS pct_da_estacao,
  (sum(ocorrencia_foco) * 2000 + count(*)) // (2 * count(*)) / 10.0 AS taxa_foco_pct
FROM (SELECT *, CASE WHEN mes BETWEEN 5 AND 9 THEN 'Estacao seca' ELSE 'Estacao umida' END AS estacao FROM loaded)
GROUP BY estacao, risco_classe
