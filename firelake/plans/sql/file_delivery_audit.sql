SELECT f.src_file, f.linhas, f.primeira_pos, f.ultima_pos, f.recebido_em,
  (SELECT count(*) FROM raw r WHERE r.src_file = f.src_file AND r.mes IS NOT NULL
     AND r.mes <> month(timezone('UTC', f.recebido_em))) AS linhas_mes_diferente,
  coalesce(p.linhas_repetidas, 0) AS linhas_repetidas
FROM (
  SELECT src_file, count(*) AS linhas, min(src_pos) AS primeira_pos, max(src_pos) AS ultima_pos,
    min(ingested_at) AS recebido_em
  FROM raw GROUP BY src_file
) f LEFT JOIN (
  SELECT r.src_file, count(*) AS linhas_repetidas
  FROM raw r JOIN dedup d ON
    r.mes IS NOT DISTINCT FROM d.mes AND r.temperatura_c IS NOT DISTINCT FROM d.temperatura_c
    AND r.umidade_relativa IS NOT DISTINCT FROM d.umidade_relativa
    AND r.velocidade_vento_kmh IS NOT DISTINCT FROM d.velocidade_vento_kmh
    AND r.precipitacao_mm IS NOT DISTINCT FROM d.precipitacao_mm
    AND r.dias_sem_chuva IS NOT DISTINCT FROM d.dias_sem_chuva AND r.ndvi IS NOT DISTINCT FROM d.ndvi
    AND r.indice_fwi IS NOT DISTINCT FROM d.indice_fwi AND r.latitude IS NOT DISTINCT FROM d.latitude
    AND r.longitude IS NOT DISTINCT FROM d.longitude AND r.altitude_m IS NOT DISTINCT FROM d.altitude_m
    AND r.tipo_cobertura IS NOT DISTINCT FROM d.tipo_cobertura
    AND r.ocorrencia_foco IS NOT DISTINCT FROM d.ocorrencia_foco
  WHERE r.src_pos > d.src_pos GROUP BY r.src_file
) p ON p.src_file = f.src_file
