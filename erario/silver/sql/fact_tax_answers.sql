-- uses: dim_unit, dim_tax_year, dim_tax_question
SELECT id_ejecutora, id_anio_aplicacion, periodo, id_formulario, id_pregunta, respuesta_id,
       respuesta_texto, respuesta_decimal, respuesta_entero, respuesta_fecha
FROM stage_tax_answers
JOIN dim_unit USING (sec_ejec)
JOIN dim_tax_year USING (ano_aplicacion)
JOIN dim_tax_question USING (formulario_id, pregunta_id)
WHERE periodo IS NOT NULL AND respuesta_id IS NOT NULL
