SELECT w.clima_id, w.regiao, w.faixa, count(f.foco_id) AS observacoes
FROM loaded_weather w LEFT JOIN loaded_units f ON f.faixa = w.faixa
GROUP BY w.clima_id, w.regiao, w.faixa
