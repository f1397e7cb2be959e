-- uses: mart_income_geo, gold_calendar
SELECT gold_calendar.anio, sum(monto_recaudado)::decimal(18, 2) AS total_recaudado
FROM mart_income_geo
JOIN gold_calendar USING (anio_mes)
GROUP BY ALL
