SELECT site_pos, CAST(timezone('UTC', requested_at) AS DATE) AS dia, count(*) AS leituras,
  avg(temperatura_c) AS temp_media, max(temperatura_c) AS temp_max, min(umidade_relativa) AS umid_min,
  sum(precipitacao_mm) AS precip_total
FROM measured WHERE fonte = 'open-meteo' GROUP BY 1, 2
