SELECT CAST(floor(altitude_m / 250) * 250 AS INTEGER) AS faixa_altitude, count(*) AS registros,
  (sum(ocorrencia_foco) * 2000 + count(*)) // (2 * count(*)) / 10.0 AS taxa_foco_pct,
  sign(sum(temp_u)) * ((2 * abs(sum(temp_u)) + count(temp_u)) // (2 * count(temp_u))) / 10.0 AS temp_media
FROM loaded_units GROUP BY 1
