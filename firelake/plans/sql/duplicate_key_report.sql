SELECT resp_id, count(*) AS copias,
  count(DISTINCT (site_pos, requested_at, received_at, logged_at, http_status, body, error)) = 1 AS identicas
FROM weather_responses GROUP BY resp_id HAVING count(*) > 1
