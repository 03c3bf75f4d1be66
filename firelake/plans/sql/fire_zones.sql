SELECT sul / 2.0 AS lat_sul, oeste / 2.0 AS lon_oeste, observacoes, focos,
  dense_rank() OVER (ORDER BY focos_zona DESC, inicio) AS zona, focos_zona
FROM (
  WITH RECURSIVE cells AS (
    SELECT CAST(floor(latitude * 2) AS BIGINT) AS sul, CAST(floor(longitude * 2) AS BIGINT) AS oeste,
      count(*) AS observacoes, CAST(sum(trunc(ocorrencia_foco)) AS BIGINT) AS focos
    FROM complete WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
  ),
  hot AS (SELECT * FROM cells WHERE focos >= 2 * (SELECT avg(focos) FROM cells WHERE focos > 0)),
  reached AS (
    SELECT sul, oeste, sul AS s, oeste AS o FROM hot
    UNION
    SELECT r.sul, r.oeste, h.sul, h.oeste FROM reached r JOIN hot h ON abs(h.sul - r.s) <= 1 AND abs(h.oeste - r.o) <= 1
  ),
  zones AS (SELECT sul, oeste, min((s, o)) AS inicio FROM reached GROUP BY ALL)
  SELECT h.*, z.inicio, CAST(sum(h.focos) OVER (PARTITION BY z.inicio) AS BIGINT) AS focos_zona
  FROM hot h JOIN zones z USING (sul, oeste)
)
