SELECT src_pos, src_file, ingested_at, mes, temperatura_c, umidade_relativa, velocidade_vento_kmh,
  precipitacao_mm, dias_sem_chuva, ndvi, indice_fwi, latitude, longitude, altitude_m, tipo_cobertura, ocorrencia_foco
FROM dedup
