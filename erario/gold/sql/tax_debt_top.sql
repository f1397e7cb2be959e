-- uses: mart_property_tax
SELECT (row_number() OVER (ORDER BY avg(valor_numerico) DESC, municipalidad))::int AS position,
       municipalidad, avg(valor_numerico) AS deuda_promedio
FROM mart_property_tax
WHERE contains(pregunta_descripcion, 'deuda')
GROUP BY municipalidad
QUALIFY position <= 10
