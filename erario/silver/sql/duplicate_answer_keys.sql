-- uses: stage_tax_answers
SELECT sec_ejec, ano_aplicacion, periodo, formulario_id, pregunta_id, respuesta_id,
       count(*) AS versions,
       min(coalesce(respuesta_decimal, respuesta_entero)) AS min_value,
       max(coalesce(respuesta_decimal, respuesta_entero)) AS max_value
FROM stage_tax_answers
WHERE COLUMNS('^(sec_ejec|ano_aplicacion|periodo|.*_id)$') IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
