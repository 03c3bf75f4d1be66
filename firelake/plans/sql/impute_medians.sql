SELECT * FROM (
  SELECT 'velocidade_vento_kmh' AS coluna, m_vento AS mediana FROM medians UNION ALL
  SELECT 'precipitacao_mm', m_precip FROM medians UNION ALL
  SELECT 'ndvi', m_ndvi FROM medians UNION ALL
  SELECT 'indice_fwi', m_fwi FROM medians UNION ALL
  SELECT 'latitude', m_lat FROM medians UNION ALL
  SELECT 'longitude', m_lon FROM medians UNION ALL
  SELECT 'altitude_m', m_alt FROM medians
) m JOIN (
  SELECT 'velocidade_vento_kmh' AS coluna, count(*) - count(velocidade_vento_kmh) AS preenchidos FROM typed UNION ALL
  SELECT 'precipitacao_mm', count(*) - count(precipitacao_mm) FROM typed UNION ALL
  SELECT 'ndvi', count(*) - count(ndvi) FROM typed UNION ALL
  SELECT 'indice_fwi', count(*) - count(indice_fwi) FROM typed UNION ALL
  SELECT 'latitude', count(*) - count(latitude) FROM typed UNION ALL
  SELECT 'longitude', count(*) - count(longitude) FROM typed UNION ALL
  SELECT 'altitude_m', count(*) - count(altitude_m) FROM typed
) z USING (coluna)
