-- uses: dim_time, fact_income, fact_tax_answers, fact_survey
SELECT 'dim_' || dimension AS table_name, count(id) AS row_count
FROM unnest(['nivel_gobierno', 'rubro', 'tipo_recurso', 'fuente_financiamiento',
             'sector', 'pliego'])
     AS listed (dimension)
LEFT JOIN (FROM dim_code_names UNION ALL FROM dim_sector_pliego) USING (dimension)
GROUP BY ALL
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'dim_unit', count(*) FROM dim_unit
UNION ALL SELECT 'dim_place', count(*) FROM dim_place
UNION ALL SELECT 'dim_generic_class', count(*) FROM dim_generic_class
UNION ALL SELECT 'dim_specific_class', count(*) FROM dim_specific_class
UNION ALL SELECT 'dim_tax_year', count(*) FROM dim_tax_year
UNION ALL SELECT 'dim_tax_form', count(*) FROM dim_tax_form
UNION ALL SELECT 'dim_tax_question', count(*) FROM dim_tax_question
UNION ALL SELECT 'dim_survey_value', count(*) FROM dim_survey_value
UNION ALL SELECT 'fact_income', count(*) FROM fact_income
UNION ALL SELECT 'fact_tax_answers', count(*) FROM fact_tax_answers
UNION ALL SELECT 'fact_survey', count(*) FROM fact_survey
