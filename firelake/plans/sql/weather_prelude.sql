-- Lookup attempts (one per resp_id) parsed into measures, and the current weather per site.
attempts AS (
  SELECT DISTINCT resp_id, site_pos, requested_at, received_at, logged_at, http_status, body, error
  FROM weather_responses
),
guarded AS (
  SELECT a.*, CASE WHEN json_valid(body) THEN body END AS jbody FROM attempts a
),
parsed AS (
  SELECT g.*,
    coalesce(http_status BETWEEN 200 AND 299, false)
      AND coalesce(json_type(jbody) = 'OBJECT', false)
      AND coalesce(json_type(json_extract(jbody, '$.current')) = 'OBJECT', false)
      AND coalesce(list_has_all(json_keys(json_extract(jbody, '$.current')),
            ['temperature_2m', 'relative_humidity_2m', 'wind_speed_10m', 'precipitation']), false) AS ok
  FROM guarded g
),
measured AS (
  SELECT resp_id, site_pos, requested_at, received_at, logged_at, http_status, body,
    CASE WHEN ok THEN CAST(json_extract_string(jbody, '$.current.temperature_2m') AS DOUBLE) END AS temperatura_c,
    CASE WHEN ok THEN CAST(json_extract_string(jbody, '$.current.relative_humidity_2m') AS DOUBLE) END AS umidade_relativa,
    CASE WHEN ok THEN CAST(json_extract_string(jbody, '$.current.wind_speed_10m') AS DOUBLE) END AS velocidade_vento_kmh,
    CASE WHEN ok THEN CAST(json_extract_string(jbody, '$.current.precipitation') AS DOUBLE) END AS precipitacao_mm,
    CASE WHEN ok THEN 'open-meteo' ELSE 'fallback' END AS fonte
  FROM parsed
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY site_pos ORDER BY requested_at DESC, resp_id DESC) AS rn
    FROM measured
  ) WHERE rn = 1
),
current_weather AS (
  SELECT s.site_pos, s.regiao, s.lat AS latitude, s.lon AS longitude,
    l.temperatura_c, l.umidade_relativa, l.velocidade_vento_kmh, l.precipitacao_mm,
    coalesce(l.fonte, 'fallback') AS fonte
  FROM monitoring_sites s LEFT JOIN latest l ON l.site_pos = s.site_pos
),
curated_weather AS (
  SELECT row_number() OVER (ORDER BY site_pos) AS clima_id, regiao, latitude, longitude,
    temperatura_c, umidade_relativa, velocidade_vento_kmh, precipitacao_mm, fonte
  FROM current_weather
),
loaded_weather AS (
  SELECT clima_id, regiao,
    CAST(CAST(latitude AS VARCHAR) AS DECIMAL(8,4)) AS latitude,
    CAST(CAST(longitude AS VARCHAR) AS DECIMAL(8,4)) AS longitude,
    CAST(CAST(temperatura_c AS VARCHAR) AS DECIMAL(5,1)) AS temperatura_c,
    CAST(CAST(umidade_relativa AS VARCHAR) AS DECIMAL(5,1)) AS umidade_relativa,
    CAST(CAST(velocidade_vento_kmh AS VARCHAR) AS DECIMAL(5,1)) AS velocidade_vento_kmh,
    CAST(CAST(precipitacao_mm AS VARCHAR) AS DECIMAL(6,1)) AS precipitacao_mm,
    fonte,
    CAST(round(CAST(CAST(latitude AS VARCHAR) AS DECIMAL(8,4))) AS INTEGER) AS faixa
  FROM curated_weather
)
