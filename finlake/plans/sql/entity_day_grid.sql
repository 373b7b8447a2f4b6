-- Every company with every day of June 2026.
SELECT c.codigo, CAST(d.day AS DATE) AS day, c.codigo || '_' || strftime(d.day, '%Y%m%d') AS parameter_key
FROM (SELECT DISTINCT codigo FROM company_bronze WHERE codigo IS NOT NULL) c,
     generate_series(DATE '2026-06-01', DATE '2026-06-30', INTERVAL 1 DAY) AS d(day)
