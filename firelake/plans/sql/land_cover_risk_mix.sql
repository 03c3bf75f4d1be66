SELECT tipo_cobertura, risco_classe, count(*) AS registros,
  (count(*) * 2000 + sum(count(*)) OVER (PARTITION BY tipo_cobertura)) // (2 * sum(count(*)) OVER (PARTITION BY tipo_cobertura)) / 10.0 AS pct_da_cobertura,
  (sum(ocorrencia_foco) * 2000 + count(*)) // (2 * count(*)) / 10.0 AS taxa_foco_pct
FROM loaded GROUP BY tipo_cobertura, risco_classe
