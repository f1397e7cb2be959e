-- uses: fact_income, dim_time
SELECT *, monto_recaudado::double / nullif(monto_pim, 0) AS pct_ejecucion,
       (monto_pim - monto_recaudado)::decimal(18, 2) AS brecha, monto_pim - monto_pia AS var_pia_pim
FROM (
    SELECT id_tiempo AS anio_mes, id_ubigeo, name AS nivel_gobierno, anio, mes,
           departamento, provincia, distrito,
           sum(monto_pia)::bigint AS monto_pia, sum(monto_pim)::bigint AS monto_pim,
           sum(monto_recaudado)::decimal(18, 2) AS monto_recaudado
    FROM fact_income
    JOIN dim_time USING (id_tiempo)
    JOIN dim_place USING (id_ubigeo)
    JOIN dim_code_names ON dimension = 'nivel_gobierno' AND id = id_nivel_gobierno
    GROUP BY ALL
)
