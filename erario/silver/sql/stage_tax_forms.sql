SELECT DISTINCT
    number(formulario_id AS smallint) AS formulario_id,
    coalesce(titulo, '') AS titulo,
    coalesce(sub_titulo, '') AS sub_titulo,
    coalesce(abreviatura, '') AS abreviatura,
    coalesce(clasificacion, '') AS clasificacion,
    coalesce(tipo_formulario, '') AS tipo_formulario
FROM tax_forms
