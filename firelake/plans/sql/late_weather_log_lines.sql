SELECT site_pos, count(*) AS tentativas,
  count(*) FILTER (WHERE (epoch_us(logged_at) - epoch_us(coalesce(received_at, requested_at))) / 1e6 > 3600) AS atrasadas,
  max((epoch_us(logged_at) - epoch_us(coalesce(received_at, requested_at))) / 1e6) AS atraso_max_s
FROM attempts GROUP BY site_pos
