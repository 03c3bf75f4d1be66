SELECT tipo_cobertura AS tipo_cobertura_bruta,
  nullif(lower(regexp_replace(tipo_cobertura,
    '^[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
    '', 'g')), '') AS cobertura_normalizada,
  count(*) AS linhas
FROM fire_observations GROUP BY tipo_cobertura
