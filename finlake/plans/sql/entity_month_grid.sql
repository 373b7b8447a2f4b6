-- Every company with every month from November 2025 to February 2026.
SELECT c.codigo, strftime(m.month, '%Y%m') AS ano_mes, c.codigo || '_' || strftime(m.month, '%Y%m') AS parameter_key
FROM (SELECT DISTINCT codigo FROM company_bronze WHERE codigo IS NOT NULL) c,
     generate_series(DATE '2025-11-01', DATE '2026-02-01', INTERVAL 1 MONTH) AS m(month)
