-- uses: stage_income, stage_tax_years, stage_survey_early, stage_survey_late
WITH years AS (
    SELECT unnest([ano_aplicacion, ano_aplicacion_inicio, ano_aplicacion_fin]) AS anio
    FROM stage_tax_years
    UNION SELECT anio FROM stage_survey_early
    UNION SELECT anio FROM stage_survey_late
), offers AS (
    SELECT 0 AS source, 0 AS id_tiempo, 0::smallint AS anio, 0::smallint AS mes, 0::smallint AS part
    UNION SELECT 1, ano_doc::int * 100 + mes_doc, ano_doc, mes_doc, NULL FROM stage_income
    UNION SELECT 2, anio, anio, NULL, NULL FROM years
)
SELECT id_tiempo, anio, mes, part AS dia, part AS hora, part AS minuto, part AS segundo
FROM offers
WHERE id_tiempo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_tiempo ORDER BY source, anio) = 1
