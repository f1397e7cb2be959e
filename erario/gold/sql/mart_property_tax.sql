-- uses: fact_tax_answers
SELECT ano_aplicacion AS anio, periodo, id_ejecutora, sec_ejec, ejecutora_nombre AS municipalidad,
       categoria, id_formulario, titulo AS formulario_titulo, id_pregunta,
       descripcion AS pregunta_descripcion, respuesta_id, respuesta_texto, respuesta_decimal,
       respuesta_entero, respuesta_fecha,
       coalesce(respuesta_decimal, respuesta_entero) AS valor_numerico
FROM fact_tax_answers
JOIN dim_unit USING (id_ejecutora)
JOIN dim_tax_year USING (id_anio_aplicacion)
JOIN dim_tax_form USING (id_formulario)
JOIN dim_tax_question USING (id_formulario, id_pregunta)
