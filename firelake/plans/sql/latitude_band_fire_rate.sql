SELECT faixa AS faixa_latitude, count(*) AS registros, sum(ocorrencia_foco) AS focos,
  (sum(ocorrencia_foco) * 2000 + count(*)) // (2 * count(*)) / 10.0 AS taxa_foco_pct,
  sign(sum(fwi_u)) * ((2 * abs(sum(fwi_u)) + count(fwi_u)) // (2 * count(fwi_u))) / 10.0 AS fwi_medio
FROM loaded_units GROUP BY faixa
