SELECT min_by(resp_id, (requested_at, resp_id)) AS resp_id, site_pos, min(requested_at) AS inicio,
  nullif(max(coalesce(proxima, 'infinity')), 'infinity') AS fim,
  count(*) AS leituras, min(umidade_relativa) AS umid_min, max(temperatura_c) AS temp_max
FROM (
  SELECT *, row_number() OVER o - row_number() OVER (PARTITION BY site_pos, umidade_relativa < 30 ORDER BY requested_at, resp_id) AS trecho,
    lead(requested_at) OVER o AS proxima
  FROM measured WHERE fonte = 'open-meteo' AND umidade_relativa IS NOT NULL
  WINDOW o AS (PARTITION BY site_pos ORDER BY requested_at, resp_id)
)
WHERE umidade_relativa < 30 GROUP BY site_pos, trecho
