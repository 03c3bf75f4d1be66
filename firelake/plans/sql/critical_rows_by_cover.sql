SELECT tipo_cobertura, count(*) AS linhas, sum(ocorrencia_foco) AS focos, max(indice_fwi) AS fwi_max
FROM loaded
WHERE risco_classe = 'critico' AND umidade_relativa < 30 AND dias_sem_chuva > 20
GROUP BY tipo_cobertura
