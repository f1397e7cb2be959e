-- uses: fact_income, fact_tax_answers
WITH counted (fact_name, rows_checked, passing) AS (
    SELECT 'fact_income', count(*), MAP {
        'period': count(id_tiempo), 'nivel_gobierno': count(id_nivel_gobierno),
        'rubro': count(id_rubro), 'tipo_recurso': count(id_tipo_recurso),
        'unit': count(id_ejecutora), 'place': count(id_ubigeo),
        'generica': count(id_generica), 'especifica': count(id_especifica),
        'sector': count(id_sector), 'pliego': count(id_pliego),
        'any': (SELECT count(*) FROM fact_income)
    }
    FROM keyed_income
    UNION ALL
    SELECT 'fact_tax_answers', count(*), MAP {
        'period': count(periodo::int + respuesta_id), 'unit': count(id_ejecutora),
        'year': count(id_anio_aplicacion), 'form': count(dim_tax_form.id_formulario),
        'question': count(id_pregunta), 'any': (SELECT count(*) FROM fact_tax_answers)
    }
    FROM stage_tax_answers
    LEFT JOIN dim_unit USING (sec_ejec)
    LEFT JOIN dim_tax_year USING (ano_aplicacion)
    LEFT JOIN dim_tax_form USING (formulario_id)
    LEFT JOIN dim_tax_question USING (formulario_id, pregunta_id)
    UNION ALL
    SELECT 'fact_survey', count(*), MAP {
        'period': count(anio), 'place': count(ccdd::int + ccpp + ccdi),
        'any': count(anio::int + ccdd + ccpp + ccdi)
    }
    FROM (FROM stage_survey_early UNION ALL BY NAME FROM stage_survey_late)
)
SELECT fact_name, unnest(map_keys(passing)) AS check_name, rows_checked,
       rows_checked - unnest(map_values(passing)) AS rows_failed
FROM counted
