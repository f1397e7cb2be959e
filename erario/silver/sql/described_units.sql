-- uses: stage_income, stage_tax_offices, stage_tax_answers
WITH offers AS (
    SELECT 1 AS source, sec_ejec, ejecutora_nombre AS name, ejecutora AS code FROM stage_income
    UNION SELECT 2, sec_ejec, nullif(municipalidad_nombre, ''), NULL FROM stage_tax_offices
    UNION SELECT 3, sec_ejec, sec_ejec::varchar, NULL FROM stage_tax_answers
)
SELECT sec_ejec, coalesce(code, sec_ejec) AS ejecutora, coalesce(name, '') AS ejecutora_nombre
FROM offers
WHERE sec_ejec IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sec_ejec ORDER BY source, name, code) = 1
