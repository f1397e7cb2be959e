-- uses: mart_property_tax, question_chains
SELECT anio, sec_ejec, formulario_id, chain[1] AS pregunta_id, count(*) AS answers,
       sum(valor_numerico) AS numeric_total
FROM mart_property_tax
JOIN question_chains USING (id_pregunta)
GROUP BY ALL
