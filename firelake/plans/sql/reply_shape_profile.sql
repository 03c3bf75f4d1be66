SELECT categoria, count(*) AS tentativas FROM (
  SELECT CASE
    WHEN http_status IS NULL THEN 'no_reply'
    WHEN NOT (http_status BETWEEN 200 AND 299) THEN 'error_status'
    WHEN NOT coalesce(json_type(jbody) = 'OBJECT', false) THEN 'not_json'
    WHEN NOT coalesce(json_type(json_extract(jbody, '$.current')) = 'OBJECT', false) THEN 'missing_current'
    WHEN NOT list_has_all(json_keys(json_extract(jbody, '$.current')),
         ['temperature_2m', 'relative_humidity_2m', 'wind_speed_10m', 'precipitation']) THEN 'missing_key'
    WHEN json_extract_string(jbody, '$.current.temperature_2m') IS NULL
      OR json_extract_string(jbody, '$.current.relative_humidity_2m') IS NULL
      OR json_extract_string(jbody, '$.current.wind_speed_10m') IS NULL
      OR json_extract_string(jbody, '$.current.precipitation') IS NULL THEN 'null_value'
    ELSE 'complete' END AS categoria
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM attempts)
) GROUP BY categoria
