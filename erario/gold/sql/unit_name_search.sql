-- uses: mart_income_unit, gold_geography
WITH totals AS (
    SELECT id_ejecutora, sec_ejec, departamento, ejecutora, categoria,
           sum(monto_recaudado)::decimal(18, 2) AS total_recaudado
    FROM mart_income_unit
    WHERE contains(upper(ejecutora), 'SANTA ROSA')
    GROUP BY ALL
)
SELECT sec_ejec, totals.departamento, id_ubigeo, ubigeo, ejecutora, categoria, provincia, distrito,
       total_recaudado
FROM totals
JOIN (SELECT DISTINCT id_ejecutora, id_ubigeo FROM fact_income) USING (id_ejecutora)
JOIN gold_geography USING (id_ubigeo)
