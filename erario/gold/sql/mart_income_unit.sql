-- uses: fact_income, dim_time
SELECT *, monto_recaudado::double / nullif(monto_pim, 0) AS pct_ejecucion,
       (monto_pim - monto_recaudado)::decimal(18, 2) AS brecha
FROM (
    SELECT anio, id_ejecutora, departamento, sec_ejec, ejecutora_nombre AS ejecutora, categoria,
           sum(monto_pia)::bigint AS monto_pia, sum(monto_pim)::bigint AS monto_pim,
           sum(monto_recaudado)::decimal(18, 2) AS monto_recaudado
    FROM fact_income
    JOIN dim_time USING (id_tiempo)
    JOIN dim_place USING (id_ubigeo)
    JOIN dim_unit USING (id_ejecutora)
    GROUP BY ALL
)
