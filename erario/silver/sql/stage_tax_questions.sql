SELECT DISTINCT
    number(formulario_id AS smallint) AS formulario_id,
    number(pregunta_id AS smallint) AS pregunta_id,
    coalesce(number(pregunta_padre_id AS smallint), 0) AS pregunta_padre_id,
    coalesce(descripcion, '') AS descripcion,
    number(tipo_cuestionario_id AS smallint) AS tipo_cuestionario_id
FROM tax_questions
