SELECT ocorrencia_foco, count(*) AS registros,
  sign(sum(temp_u)) * ((2 * abs(sum(temp_u)) + count(temp_u)) // (2 * count(temp_u))) / 10.0 AS temp_media,
  sign(sum(umid_u)) * ((2 * abs(sum(umid_u)) + count(umid_u)) // (2 * count(umid_u))) / 10.0 AS umid_media,
  sign(sum(vento_u)) * ((2 * abs(sum(vento_u)) + count(vento_u)) // (2 * count(vento_u))) / 10.0 AS vento_media,
  sign(sum(fwi_u)) * ((2 * abs(sum(fwi_u)) + count(fwi_u)) // (2 * count(fwi_u))) / 10.0 AS fwi_medio,
  sign(sum(dias_sem_chuva)) * ((20 * abs(sum(dias_sem_chuva)) + count(dias_sem_chuva)) // (2 * count(dias_sem_chuva))) / 10.0 AS dias_secos_media,
  sign(sum(ndvi_u)) * ((2 * abs(sum(ndvi_u)) + count(ndvi_u)) // (2 * count(ndvi_u))) / 1000.0 AS ndvi_medio
FROM loaded_units GROUP BY ocorrencia_foco
