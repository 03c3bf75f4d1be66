SELECT mes, risco_classe, count(*) AS registros,
  (count(*) * 2000 + sum(count(*)) OVER (PARTITION BY mes)) // (2 * sum(count(*)) OVER (PARTITION BY mes)) / 10.0 AS pct_do_mes,
  (sum(ocorrencia_foco) * 2000 + count(*)) // (2 * count(*)) / 10.0 AS taxa_foco_pct
FROM loaded GROUP BY mes, risco_classe
