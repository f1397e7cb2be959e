-- uses: mart_income_geo, mart_income_classifier, mart_income_unit, mart_property_tax, mart_survey
WITH lines (table_name, anio, amount) AS (
    SELECT 'mart_income_geo', anio, monto_recaudado FROM mart_income_geo
    UNION ALL SELECT 'mart_income_classifier', anio, monto_recaudado FROM mart_income_classifier
    UNION ALL SELECT 'mart_income_unit', anio, monto_recaudado FROM mart_income_unit
    UNION ALL SELECT 'mart_property_tax', anio, valor_numerico FROM mart_property_tax
    UNION ALL SELECT 'mart_survey', anio, valor_numerico FROM mart_survey
)
SELECT table_name, anio, count(*) AS row_count, coalesce(sum(amount), 0) AS control_total
FROM lines
GROUP BY ALL
