SELECT estacao, tipo_cobertura, risco_classe, ar_seco, seca_longa, registros, focos,
  floor((2000 * focos + registros) / (2 * registros)) / 10 AS taxa_foco_pct
FROM (
  WITH described AS (
    SELECT CASE WHEN mes BETWEEN 5 AND 9 THEN 'Estacao seca' ELSE 'Estacao umida' END AS e, tipo_cobertura AS c, risco_classe AS r,
      umidade_relativa < 30 AS a, dias_sem_chuva > 20 AS s, ocorrencia_foco AS f
    FROM loaded
  ),
  patterns AS (
    SELECT m, CASE WHEN m & 1 > 0 THEN e END AS estacao, CASE WHEN m & 2 > 0 THEN c END AS tipo_cobertura,
      CASE WHEN m & 4 > 0 THEN r END AS risco_classe, CASE WHEN m & 8 > 0 THEN a END AS ar_seco,
      CASE WHEN m & 16 > 0 THEN s END AS seca_longa, count(*) AS registros, CAST(sum(f) AS BIGINT) AS focos
    FROM described, range(32) t(m) WHERE m & 2 = 0 OR c IS NOT NULL GROUP BY ALL
  )
  SELECT * FROM patterns p
  WHERE m > 0 AND 100 * registros >= (SELECT count(*) FROM loaded) AND NOT EXISTS (
    SELECT 1 FROM patterns q
    WHERE q.m <> p.m AND q.m & p.m = q.m AND q.focos * p.registros >= p.focos * q.registros
      AND (q.m & 1 = 0 OR q.estacao = p.estacao) AND (q.m & 2 = 0 OR q.tipo_cobertura = p.tipo_cobertura)
      AND (q.m & 4 = 0 OR q.risco_classe = p.risco_classe) AND (q.m & 8 = 0 OR q.ar_seco = p.ar_seco)
      AND (q.m & 16 = 0 OR q.seca_longa = p.seca_longa)
  )
)
