SELECT 'decimal_overflow' AS regra, count(*) FILTER (WHERE
    abs(round(temperatura_c, 1)) >= 10000 OR abs(round(umidade_relativa, 1)) >= 10000
    OR abs(round(velocidade_vento_kmh, 1)) >= 10000 OR abs(round(precipitacao_mm, 1)) >= 100000
    OR abs(round(ndvi, 3)) >= 100 OR abs(round(indice_fwi, 1)) >= 100000
    OR abs(round(latitude, 4)) >= 10000 OR abs(round(longitude, 4)) >= 10000
    OR abs(round(altitude_m)) >= 1000000 OR abs(mes) >= 100 OR abs(dias_sem_chuva) >= 10000
    OR abs(ocorrencia_foco) >= 10) AS linhas FROM curated
UNION ALL
SELECT 'text_too_long', count(*) FILTER (WHERE length(tipo_cobertura) > 20 OR length(risco_classe) > 10) FROM curated
UNION ALL
SELECT 'key_invalid', count(*) FILTER (WHERE foco_id IS NULL OR n > 1)
FROM (SELECT foco_id, count(*) OVER (PARTITION BY foco_id) AS n FROM curated)
