-- uses: stage_income
WITH offers (dimension, numeric_code, code, name) AS (
    SELECT 'nivel_gobierno', 0, nivel_gobierno, nivel_gobierno_nombre FROM stage_income
    UNION SELECT 'rubro', rubro, rubro::varchar, rubro_nombre FROM stage_income
    UNION SELECT 'tipo_recurso', 0, tipo_recurso, tipo_recurso_nombre FROM stage_income
    UNION
    SELECT 'fuente_financiamiento', fuente_financiamiento, fuente_financiamiento::varchar,
           fuente_financiamiento_nombre
    FROM stage_income
)
SELECT dimension, code,
       (row_number() OVER (PARTITION BY dimension ORDER BY numeric_code, code))::int AS id,
       min(name) AS name
FROM offers
WHERE code IS NOT NULL AND name IS NOT NULL
GROUP BY dimension, numeric_code, code
