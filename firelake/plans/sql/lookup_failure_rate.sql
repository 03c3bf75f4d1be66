SELECT s.site_pos, s.regiao, coalesce(t.tentativas, 0) AS tentativas, coalesce(t.falhas, 0) AS falhas,
  CASE WHEN coalesce(t.tentativas, 0) > 0 THEN (t.falhas * 2000 + t.tentativas) // (2 * t.tentativas) / 10.0 END AS taxa_falha_pct
FROM monitoring_sites s LEFT JOIN (
  SELECT site_pos, count(*) AS tentativas, count(*) FILTER (WHERE fonte = 'fallback') AS falhas
  FROM measured GROUP BY site_pos
) t ON t.site_pos = s.site_pos
