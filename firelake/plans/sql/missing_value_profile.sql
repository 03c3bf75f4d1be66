SELECT 'src_pos' AS coluna, count(*) AS linhas, count(*) - count(src_pos) AS nulos, 0 AS nans FROM fire_observations
UNION ALL
SELECT 'src_file' AS coluna, count(*) AS linhas, count(*) - count(src_file) AS nulos, 0 AS nans FROM fire_observations
UNION ALL
SELECT 'ingested_at' AS coluna, count(*) AS linhas, count(*) - count(ingested_at) AS nulos, 0 AS nans FROM fire_observations
UNION ALL
SELECT 'mes' AS coluna, count(*) AS linhas, count(*) - count(mes) AS nulos, count(*) FILTER (WHERE isnan(mes)) AS nans FROM fire_observations
UNION ALL
SELECT 'temperatura_c' AS coluna, count(*) AS linhas, count(*) - count(temperatura_c) AS nulos, count(*) FILTER (WHERE isnan(temperatura_c)) AS nans FROM fire_observations
UNION ALL
SELECT 'umidade_relativa' AS coluna, count(*) AS linhas, count(*) - count(umidade_relativa) AS nulos, count(*) FILTER (WHERE isnan(umidade_relativa)) AS nans FROM fire_observations
UNION ALL
SELECT 'velocidade_vento_kmh' AS coluna, count(*) AS linhas, count(*) - count(velocidade_vento_kmh) AS nulos, count(*) FILTER (WHERE isnan(velocidade_vento_kmh)) AS nans FROM fire_observations
UNION ALL
SELECT 'precipitacao_mm' AS coluna, count(*) AS linhas, count(*) - count(precipitacao_mm) AS nulos, count(*) FILTER (WHERE isnan(precipitacao_mm)) AS nans FROM fire_observations
UNION ALL
SELECT 'dias_sem_chuva' AS coluna, count(*) AS linhas, count(*) - count(dias_sem_chuva) AS nulos, count(*) FILTER (WHERE isnan(dias_sem_chuva)) AS nans FROM fire_observations
UNION ALL
SELECT 'ndvi' AS coluna, count(*) AS linhas, count(*) - count(ndvi) AS nulos, count(*) FILTER (WHERE isnan(ndvi)) AS nans FROM fire_observations
UNION ALL
SELECT 'indice_fwi' AS coluna, count(*) AS linhas, count(*) - count(indice_fwi) AS nulos, count(*) FILTER (WHERE isnan(indice_fwi)) AS nans FROM fire_observations
UNION ALL
SELECT 'latitude' AS coluna, count(*) AS linhas, count(*) - count(latitude) AS nulos, count(*) FILTER (WHERE isnan(latitude)) AS nans FROM fire_observations
UNION ALL
SELECT 'longitude' AS coluna, count(*) AS linhas, count(*) - count(longitude) AS nulos, count(*) FILTER (WHERE isnan(longitude)) AS nans FROM fire_observations
UNION ALL
SELECT 'altitude_m' AS coluna, count(*) AS linhas, count(*) - count(altitude_m) AS nulos, count(*) FILTER (WHERE isnan(altitude_m)) AS nans FROM fire_observations
UNION ALL
SELECT 'tipo_cobertura' AS coluna, count(*) AS linhas, count(*) - count(tipo_cobertura) AS nulos, 0 AS nans FROM fire_observations
UNION ALL
SELECT 'ocorrencia_foco' AS coluna, count(*) AS linhas, count(*) - count(ocorrencia_foco) AS nulos, count(*) FILTER (WHERE isnan(ocorrencia_foco)) AS nans FROM fire_observations
