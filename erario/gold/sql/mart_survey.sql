-- uses: fact_survey
SELECT id_tiempo::smallint AS anio, id_ubigeo, departamento, provincia, distrito,
       tipomuni AS tipo_muni, id_pregunta, nombre_campo, descripcion, valor AS valor_texto,
       number(valor AS money) AS valor_numerico,
       (valor_numerico = 1 OR upper(trim(valor, ' ')) IN ('SI', 'X', 'TRUE', 'VERDADERO', 'S'))
           IS TRUE AS es_afirmativo
FROM fact_survey
JOIN dim_place USING (id_ubigeo)
JOIN dim_survey_value USING (id_pregunta)
