-- uses: mart_survey
SELECT departamento, descripcion, count(*) AS municipios_con_servicio,
       (row_number() OVER highest_first)::int AS position
FROM mart_survey
WHERE es_afirmativo
GROUP BY departamento, descripcion
WINDOW highest_first AS (PARTITION BY departamento ORDER BY count(*) DESC, descripcion)
