SELECT p.src_pos, p.site_pos, r.resp_id, epoch_us(p.ingested_at - r.requested_at) / 1e6 AS idade_s,
  r.temperatura_c, r.umidade_relativa, r.velocidade_vento_kmh, r.precipitacao_mm
FROM (SELECT c.src_pos, c.ingested_at, s.site_pos FROM complete c JOIN monitoring_sites s ON round(s.lat) = round(c.latitude)) p
ASOF LEFT JOIN (
  SELECT * FROM measured WHERE fonte = 'open-meteo'
  QUALIFY row_number() OVER (PARTITION BY site_pos, requested_at ORDER BY resp_id DESC) = 1
) r ON p.site_pos = r.site_pos AND p.ingested_at >= r.requested_at
