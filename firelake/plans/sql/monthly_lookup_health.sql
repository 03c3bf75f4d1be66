SELECT CAST(month(timezone('UTC', requested_at)) AS INTEGER) AS mes_pedido, count(*) AS tentativas,
  count(*) FILTER (WHERE fonte = 'fallback') AS falhas,
  (count(*) FILTER (WHERE fonte = 'fallback') * 2000 + count(*)) // (2 * count(*)) / 10.0 AS taxa_falha_pct
FROM measured GROUP BY 1
