-- Company codes to plan for, exactly as stored.
SELECT DISTINCT codigo FROM company_bronze WHERE codigo IS NOT NULL
