-- uses: mart_income_geo
SELECT departamento,
       (row_number() OVER (ORDER BY sum(monto_recaudado) DESC, departamento))::int AS position,
       sum(monto_pia)::bigint AS monto_pia, sum(monto_pim)::bigint AS monto_pim,
       sum(monto_recaudado)::decimal(18, 2) AS monto_recaudado, avg(pct_ejecucion) AS pct_promedio
FROM mart_income_geo
GROUP BY departamento
