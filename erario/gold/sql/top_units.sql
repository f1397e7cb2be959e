-- uses: mart_income_unit
SELECT (row_number() OVER (ORDER BY total DESC, ejecutora, departamento))::int AS position, *
FROM (
    SELECT ejecutora, departamento, sum(monto_recaudado)::decimal(18, 2) AS total
    FROM mart_income_unit
    GROUP BY ALL
)
QUALIFY position <= 10
