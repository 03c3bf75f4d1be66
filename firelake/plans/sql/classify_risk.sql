SELECT src_pos, indice_fwi,
  CASE WHEN indice_fwi < 12 THEN 'baixo' WHEN indice_fwi < 18 THEN 'moderado'
       WHEN indice_fwi < 24 THEN 'alto' ELSE 'critico' END AS risco_classe
FROM raw
