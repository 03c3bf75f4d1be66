-- Loaded fact rows built from the delivered observation lines, step by step.
raw AS (
  SELECT src_pos, src_file, ingested_at,
    CASE WHEN NOT isnan(mes) THEN mes END AS mes,
    CASE WHEN NOT isnan(temperatura_c) THEN temperatura_c END AS temperatura_c,
    CASE WHEN NOT isnan(umidade_relativa) THEN umidade_relativa END AS umidade_relativa,
    CASE WHEN NOT isnan(velocidade_vento_kmh) THEN velocidade_vento_kmh END AS velocidade_vento_kmh,
    CASE WHEN NOT isnan(precipitacao_mm) THEN precipitacao_mm END AS precipitacao_mm,
    CASE WHEN NOT isnan(dias_sem_chuva) THEN dias_sem_chuva END AS dias_sem_chuva,
    CASE WHEN NOT isnan(ndvi) THEN ndvi END AS ndvi,
    CASE WHEN NOT isnan(indice_fwi) THEN indice_fwi END AS indice_fwi,
    CASE WHEN NOT isnan(latitude) THEN latitude END AS latitude,
    CASE WHEN NOT isnan(longitude) THEN longitude END AS longitude,
    CASE WHEN NOT isnan(altitude_m) THEN altitude_m END AS altitude_m,
    tipo_cobertura,
    CASE WHEN NOT isnan(ocorrencia_foco) THEN ocorrencia_foco END AS ocorrencia_foco
  FROM fire_observations
),
dedup AS (
  SELECT min(src_pos) AS src_pos, arg_min(src_file, src_pos) AS src_file,
    arg_min(ingested_at, src_pos) AS ingested_at,
    mes, temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm, dias_sem_chuva,
    ndvi, indice_fwi, latitude, longitude, altitude_m, tipo_cobertura, ocorrencia_foco
  FROM raw
  GROUP BY mes, temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm,
    dias_sem_chuva, ndvi, indice_fwi, latitude, longitude, altitude_m, tipo_cobertura, ocorrencia_foco
),
complete AS (
  SELECT * FROM dedup
  WHERE temperatura_c IS NOT NULL AND umidade_relativa IS NOT NULL AND ocorrencia_foco IS NOT NULL
),
typed AS (
  SELECT src_pos, CAST(trunc(mes) AS INTEGER) AS mes, temperatura_c, umidade_relativa,
    velocidade_vento_kmh, precipitacao_mm, CAST(trunc(dias_sem_chuva) AS INTEGER) AS dias_sem_chuva,
    ndvi, indice_fwi, latitude, longitude, altitude_m,
    nullif(lower(regexp_replace(tipo_cobertura,
      '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
      '', 'g')), '') AS tipo_cobertura,
    CAST(trunc(ocorrencia_foco) AS INTEGER) AS ocorrencia_foco
  FROM complete
),
sorted_values AS (
  SELECT
    list_sort(list(velocidade_vento_kmh) FILTER (WHERE velocidade_vento_kmh IS NOT NULL)) AS l_vento,
    list_sort(list(precipitacao_mm) FILTER (WHERE precipitacao_mm IS NOT NULL)) AS l_precip,
    list_sort(list(ndvi) FILTER (WHERE ndvi IS NOT NULL)) AS l_ndvi,
    list_sort(list(indice_fwi) FILTER (WHERE indice_fwi IS NOT NULL)) AS l_fwi,
    list_sort(list(latitude) FILTER (WHERE latitude IS NOT NULL)) AS l_lat,
    list_sort(list(longitude) FILTER (WHERE longitude IS NOT NULL)) AS l_lon,
    list_sort(list(altitude_m) FILTER (WHERE altitude_m IS NOT NULL)) AS l_alt
  FROM typed
),
medians AS (
  SELECT
    (l_vento[(len(l_vento) + 1) // 2] + l_vento[len(l_vento) // 2 + 1]) / 2 AS m_vento,
    (l_precip[(len(l_precip) + 1) // 2] + l_precip[len(l_precip) // 2 + 1]) / 2 AS m_precip,
    (l_ndvi[(len(l_ndvi) + 1) // 2] + l_ndvi[len(l_ndvi) // 2 + 1]) / 2 AS m_ndvi,
    (l_fwi[(len(l_fwi) + 1) // 2] + l_fwi[len(l_fwi) // 2 + 1]) / 2 AS m_fwi,
    (l_lat[(len(l_lat) + 1) // 2] + l_lat[len(l_lat) // 2 + 1]) / 2 AS m_lat,
    (l_lon[(len(l_lon) + 1) // 2] + l_lon[len(l_lon) // 2 + 1]) / 2 AS m_lon,
    (l_alt[(len(l_alt) + 1) // 2] + l_alt[len(l_alt) // 2 + 1]) / 2 AS m_alt
  FROM sorted_values
),
imputed AS (
  SELECT t.src_pos, t.mes, t.temperatura_c, t.umidade_relativa,
    coalesce(t.velocidade_vento_kmh, m.m_vento) AS velocidade_vento_kmh,
    coalesce(t.precipitacao_mm, m.m_precip) AS precipitacao_mm,
    t.dias_sem_chuva,
    coalesce(t.ndvi, m.m_ndvi) AS ndvi,
    coalesce(t.indice_fwi, m.m_fwi) AS indice_fwi,
    coalesce(t.latitude, m.m_lat) AS latitude,
    coalesce(t.longitude, m.m_lon) AS longitude,
    coalesce(t.altitude_m, m.m_alt) AS altitude_m,
    t.tipo_cobertura, t.ocorrencia_foco
  FROM typed t CROSS JOIN medians m
),
curated AS (
  SELECT row_number() OVER (ORDER BY src_pos) AS foco_id, mes, temperatura_c, umidade_relativa,
    velocidade_vento_kmh, precipitacao_mm, dias_sem_chuva, ndvi, indice_fwi, latitude, longitude,
    altitude_m, tipo_cobertura, ocorrencia_foco,
    CASE WHEN indice_fwi < 12 THEN 'baixo' WHEN indice_fwi < 18 THEN 'moderado'
         WHEN indice_fwi < 24 THEN 'alto' ELSE 'critico' END AS risco_classe,
    src_pos
  FROM imputed
),
loaded AS (
  SELECT foco_id, mes,
    CAST(CAST(temperatura_c AS VARCHAR) AS DECIMAL(5,1)) AS temperatura_c,
    CAST(CAST(umidade_relativa AS VARCHAR) AS DECIMAL(5,1)) AS umidade_relativa,
    CAST(CAST(velocidade_vento_kmh AS VARCHAR) AS DECIMAL(5,1)) AS velocidade_vento_kmh,
    CAST(CAST(precipitacao_mm AS VARCHAR) AS DECIMAL(6,1)) AS precipitacao_mm,
    dias_sem_chuva,
    CAST(CAST(ndvi AS VARCHAR) AS DECIMAL(5,3)) AS ndvi,
    CAST(CAST(indice_fwi AS VARCHAR) AS DECIMAL(6,1)) AS indice_fwi,
    CAST(CAST(latitude AS VARCHAR) AS DECIMAL(8,4)) AS latitude,
    CAST(CAST(longitude AS VARCHAR) AS DECIMAL(8,4)) AS longitude,
    CAST(CAST(CAST(altitude_m AS VARCHAR) AS DECIMAL(6,0)) AS INTEGER) AS altitude_m,
    tipo_cobertura, ocorrencia_foco, risco_classe
  FROM curated
),
-- Exact means and rates: sums of unscaled integers, rounded half away from zero.
loaded_units AS (
  SELECT *,
    CAST(temperatura_c * 10 AS BIGINT) AS temp_u,
    CAST(umidade_relativa * 10 AS BIGINT) AS umid_u,
    CAST(velocidade_vento_kmh * 10 AS BIGINT) AS vento_u,
    CAST(indice_fwi * 10 AS BIGINT) AS fwi_u,
    CAST(ndvi * 1000 AS BIGINT) AS ndvi_u,
    CAST(round(latitude) AS INTEGER) AS faixa
  FROM loaded
)
