SELECT src_pos, src_file,
  CASE WHEN mes IS NULL AND dias_sem_chuva IS NULL THEN 'mes,dias_sem_chuva'
       WHEN mes IS NULL THEN 'mes' ELSE 'dias_sem_chuva' END AS problema
FROM complete WHERE mes IS NULL OR dias_sem_chuva IS NULL
