-- uses: mart_income_geo
SELECT anio_mes, sum(monto_pia)::bigint AS monto_pia, sum(monto_pim)::bigint AS monto_pim,
       sum(monto_recaudado)::decimal(18, 2) AS monto_recaudado
FROM mart_income_geo
GROUP BY ALL
