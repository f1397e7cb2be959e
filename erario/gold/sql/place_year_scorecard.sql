-- uses: mart_income_geo, mart_survey, mart_property_tax, gold_geography
WITH income AS (
    SELECT anio, id_ubigeo, sum(monto_pim)::bigint AS monto_pim,
           sum(monto_recaudado)::decimal(18, 2) AS monto_recaudado
    FROM mart_income_geo
    GROUP BY ALL
), answers AS (
    SELECT anio, id_ubigeo, avg(es_afirmativo::int) AS survey_coverage FROM mart_survey GROUP BY ALL
), homes AS (
    SELECT id_ejecutora, min(id_ubigeo) AS id_ubigeo FROM fact_income GROUP BY ALL
), taxes AS (
    SELECT anio, id_ubigeo, count(*) AS tax_answers,
           sum(valor_numerico) FILTER (contains(pregunta_descripcion, 'deuda')) AS tax_debt
    FROM mart_property_tax
    JOIN homes USING (id_ejecutora)
    GROUP BY ALL
)
SELECT anio, id_ubigeo, ubigeo, monto_pim, monto_recaudado, survey_coverage, tax_answers, tax_debt
FROM income
FULL JOIN answers USING (anio, id_ubigeo)
FULL JOIN taxes USING (anio, id_ubigeo)
JOIN gold_geography USING (id_ubigeo)
