SELECT dias_sem_chuva, count(*) AS registros, sum(ocorrencia_foco) AS focos,
  (sum(ocorrencia_foco) * 2000 + count(*)) // (2 * count(*)) / 10.0 AS taxa_foco_pct
FROM loaded GROUP BY dias_sem_chuva
