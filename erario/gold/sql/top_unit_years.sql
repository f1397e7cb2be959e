-- uses: mart_income_unit
SELECT (row_number() OVER highest_first)::int AS position,
       anio, sec_ejec, ejecutora, departamento, monto_recaudado
FROM mart_income_unit
WINDOW highest_first AS (ORDER BY monto_recaudado DESC, anio, sec_ejec, departamento)
QUALIFY position <= 10
