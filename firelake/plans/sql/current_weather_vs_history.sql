SELECT w.clima_id, w.regiao, w.temperatura_c AS temp_atual, b.temp_historica,
  (CAST(w.temperatura_c * 10 AS BIGINT) - CAST(round(b.temp_historica * 10) AS BIGINT)) / 10.0 AS dif_temp,
  w.umidade_relativa AS umid_atual, b.umid_historica
FROM loaded_weather w LEFT JOIN (
  SELECT faixa,
    sign(sum(temp_u)) * ((2 * abs(sum(temp_u)) + count(temp_u)) // (2 * count(temp_u))) / 10.0 AS temp_historica,
    sign(sum(umid_u)) * ((2 * abs(sum(umid_u)) + count(umid_u)) // (2 * count(umid_u))) / 10.0 AS umid_historica
  FROM loaded_units GROUP BY faixa
) b ON b.faixa = w.faixa
