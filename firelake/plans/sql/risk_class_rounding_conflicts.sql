SELECT risco_classe, classe_pelo_gravado, count(*) AS linhas FROM (
  SELECT risco_classe,
    CASE WHEN indice_fwi < 12 THEN 'baixo' WHEN indice_fwi < 18 THEN 'moderado'
         WHEN indice_fwi < 24 THEN 'alto' ELSE 'critico' END AS classe_pelo_gravado
  FROM loaded
) WHERE risco_classe IS DISTINCT FROM classe_pelo_gravado
GROUP BY risco_classe, classe_pelo_gravado
