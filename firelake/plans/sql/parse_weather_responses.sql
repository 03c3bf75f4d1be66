SELECT resp_id, site_pos, requested_at, temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm, fonte
FROM measured
