SELECT DISTINCT * REPLACE (
    number(sec_ejec AS bigint) AS sec_ejec,
    number(ano_aplicacion AS smallint) AS ano_aplicacion,
    number(periodo AS smallint) AS periodo,
    number(formulario_id AS smallint) AS formulario_id,
    number(pregunta_id AS smallint) AS pregunta_id,
    number(respuesta_id AS smallint) AS respuesta_id,
    number(respuesta_decimal AS money) AS respuesta_decimal,
    number(respuesta_entero AS int) AS respuesta_entero
)
FROM tax_answers
