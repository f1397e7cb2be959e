-- uses: dim_place, dim_survey_value
SELECT anio::int AS id_tiempo, id_ubigeo, tipomuni, id_pregunta
FROM survey_cells
JOIN dim_survey_value USING (nombre_campo, valor)
JOIN dim_place ON codigo_departamento = ccdd AND codigo_provincia = ccpp AND codigo_distrito = ccdi
WHERE anio IS NOT NULL
