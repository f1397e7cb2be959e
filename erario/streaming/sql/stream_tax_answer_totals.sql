-- uses: stage_tax_answers, dim_tax_year, dim_tax_question
SELECT ano_aplicacion, formulario_id, pregunta_id, descripcion, count(*) AS answers,
       count(coalesce(respuesta_decimal, respuesta_entero)) AS numeric_answers,
       sum(coalesce(respuesta_decimal, respuesta_entero)) AS numeric_total
FROM stage_tax_answers
JOIN dim_tax_year USING (ano_aplicacion)
JOIN dim_tax_question USING (formulario_id, pregunta_id)
WHERE sec_ejec IS NOT NULL AND periodo IS NOT NULL AND respuesta_id IS NOT NULL
GROUP BY ALL
