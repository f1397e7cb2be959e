-- uses: mart_income_geo, gold_geography
SELECT anio,
       CASE grouping(codigo_departamento, codigo_provincia, codigo_distrito)
           WHEN 0 THEN 'district' WHEN 1 THEN 'province' WHEN 3 THEN 'department' ELSE 'country'
       END AS level,
       codigo_departamento, codigo_provincia, codigo_distrito,
       sum(monto_pia)::bigint AS monto_pia, sum(monto_pim)::bigint AS monto_pim,
       sum(monto_recaudado)::decimal(18, 2) AS monto_recaudado,
       sum(monto_recaudado)::double / nullif(sum(monto_pim), 0) AS pct_ejecucion
FROM mart_income_geo
JOIN gold_geography USING (id_ubigeo)
GROUP BY anio, ROLLUP (codigo_departamento, codigo_provincia, codigo_distrito)
