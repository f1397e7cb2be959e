-- uses: survey_cells
SELECT nombre_campo, valor, row_number() OVER (ORDER BY nombre_campo, valor) AS id_pregunta,
       nombre_campo AS descripcion, '' AS metadata, NULL::int AS id_padre
FROM (SELECT DISTINCT nombre_campo, valor FROM survey_cells)
