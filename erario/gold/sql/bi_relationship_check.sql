-- uses: gold_calendar, gold_geography, mart_income_geo, mart_income_classifier, mart_income_unit
-- uses: mart_property_tax, mart_survey
WITH links (mart_name, dimension_name, key_column) AS (
    VALUES ('mart_income_geo', 'gold_calendar', 'anio_mes'),
           ('mart_income_classifier', 'gold_years', 'anio'),
           ('mart_income_unit', 'gold_years', 'anio'),
           ('mart_property_tax', 'gold_years', 'anio'),
           ('mart_survey', 'gold_years', 'anio'),
           ('mart_income_geo', 'gold_geography', 'id_ubigeo'),
           ('mart_survey', 'gold_geography', 'id_ubigeo')
), members (linked_by, member) AS (
    SELECT 'anio_mes', anio_mes FROM gold_calendar
    UNION ALL SELECT 'anio', anio FROM gold_years
    UNION ALL SELECT 'id_ubigeo', id_ubigeo FROM gold_geography
), lines (mart, linked_by, member, amount) AS (
    SELECT 'mart_income_geo', 'anio_mes', anio_mes, monto_recaudado FROM mart_income_geo
    UNION ALL
    SELECT 'mart_income_classifier', 'anio', anio, monto_recaudado FROM mart_income_classifier
    UNION ALL SELECT 'mart_income_unit', 'anio', anio, monto_recaudado FROM mart_income_unit
    UNION ALL SELECT 'mart_property_tax', 'anio', anio, valor_numerico FROM mart_property_tax
    UNION ALL SELECT 'mart_survey', 'anio', anio, valor_numerico FROM mart_survey
    UNION ALL SELECT 'mart_income_geo', 'id_ubigeo', id_ubigeo, monto_recaudado FROM mart_income_geo
    UNION ALL SELECT 'mart_survey', 'id_ubigeo', id_ubigeo, valor_numerico FROM mart_survey
), orphans AS (
    FROM lines ANTI JOIN members USING (linked_by, member)
), unused AS (
    SELECT mart_name AS mart, linked_by, member FROM links JOIN members ON linked_by = key_column
    EXCEPT
    SELECT mart, linked_by, member FROM lines
)
SELECT mart_name, dimension_name, key_column,
       (SELECT count(*) FROM lines WHERE mart = mart_name AND linked_by = key_column) AS mart_rows,
       count(mart) AS orphan_rows, count(DISTINCT member) AS orphan_keys,
       coalesce(sum(amount), 0) AS orphan_total,
       (SELECT count(*) FROM unused WHERE mart = mart_name AND linked_by = key_column)
           AS unused_keys,
       count(mart) = 0
           AND (SELECT count(*) = count(DISTINCT member) FROM members WHERE linked_by = key_column)
           AS intact
FROM links LEFT JOIN orphans ON mart = mart_name AND linked_by = key_column
GROUP BY mart_name, dimension_name, key_column
