-- uses: stage_income, stage_tax_offices, stage_survey_early, stage_survey_late
WITH offers (source, dd, pp, di, departamento, provincia, distrito) AS (
    SELECT 1, departamento_ejecutora, provincia_ejecutora, distrito_ejecutora,
           departamento_ejecutora_nombre, provincia_ejecutora_nombre, distrito_ejecutora_nombre
    FROM stage_income
    UNION
    SELECT 2, departamento, provincia, distrito,
           departamento_nombre, provincia_nombre, distrito_nombre
    FROM stage_tax_offices
    UNION SELECT 3, ccdd, ccpp, ccdi, departamento, provincia, distrito FROM stage_survey_early
    UNION SELECT 4, ccdd, ccpp, ccdi, departamento, ccpp::varchar, distrito FROM stage_survey_late
), places AS (
    SELECT DISTINCT ON (dd, pp, di) *
    FROM offers
    WHERE dd IS NOT NULL AND pp IS NOT NULL AND di IS NOT NULL
    ORDER BY source, departamento, provincia, distrito
)
SELECT dd AS codigo_departamento, pp AS codigo_provincia, di AS codigo_distrito,
       (row_number() OVER (ORDER BY dd, pp, di))::int AS id_ubigeo,
       departamento, provincia, distrito
FROM places
