SELECT classe, limite_inferior, count(*) AS registros,
  (sum(ocorrencia_foco) * 2000 + count(*)) // (2 * count(*)) / 10.0 AS taxa_foco_pct
FROM (
  SELECT c.ocorrencia_foco,
    CASE WHEN c.indice_fwi < q.q1 THEN 'baixo' WHEN c.indice_fwi < q.q2 THEN 'moderado'
         WHEN c.indice_fwi < q.q3 THEN 'alto' ELSE 'critico' END AS classe,
    CASE WHEN c.indice_fwi < q.q1 THEN NULL WHEN c.indice_fwi < q.q2 THEN q.q1
         WHEN c.indice_fwi < q.q3 THEN q.q2 ELSE q.q3 END AS limite_inferior
  FROM curated c CROSS JOIN (
    SELECT quantile_cont(indice_fwi, 0.25) AS q1, quantile_cont(indice_fwi, 0.5) AS q2,
      quantile_cont(indice_fwi, 0.75) AS q3 FROM curated
  ) q
) GROUP BY classe, limite_inferior
