-- uses: gold_calendar, gold_geography, mart_income_geo, mart_income_classifier, mart_income_unit
-- uses: mart_property_tax, mart_survey
SELECT 'gold_calendar' AS table_name, count(*) AS row_count, NULL::decimal(38, 2) AS control_total
FROM gold_calendar
UNION ALL SELECT 'gold_years', count(*), NULL FROM gold_years
UNION ALL SELECT 'gold_geography', count(*), NULL FROM gold_geography
UNION ALL
SELECT 'mart_income_geo', count(*), coalesce(sum(monto_recaudado), 0) FROM mart_income_geo
UNION ALL
SELECT 'mart_income_classifier', count(*), coalesce(sum(monto_recaudado), 0)
FROM mart_income_classifier
UNION ALL
SELECT 'mart_income_unit', count(*), coalesce(sum(monto_recaudado), 0) FROM mart_income_unit
UNION ALL
SELECT 'mart_property_tax', count(*), coalesce(sum(valor_numerico), 0) FROM mart_property_tax
UNION ALL
SELECT 'mart_survey', count(*), coalesce(sum(valor_numerico), 0) FROM mart_survey
