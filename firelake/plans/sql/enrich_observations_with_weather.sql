SELECT f.foco_id, w.clima_id, f.indice_fwi, f.ocorrencia_foco, w.regiao, w.temperatura_c AS temp_atual_api, w.fonte
FROM loaded_units f JOIN loaded_weather w ON f.faixa = w.faixa
