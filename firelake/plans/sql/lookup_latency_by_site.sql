SELECT site_pos, count(*) AS respostas,
  avg((epoch_us(received_at) - epoch_us(requested_at)) / 1e6) AS latencia_media_s,
  max((epoch_us(received_at) - epoch_us(requested_at)) / 1e6) AS latencia_max_s
FROM attempts WHERE received_at IS NOT NULL GROUP BY site_pos
