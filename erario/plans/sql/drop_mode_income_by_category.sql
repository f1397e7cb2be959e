-- uses: fact_income_drop, dim_time
-- What a full run exports, given bronze tables that already hold the landed rows.
SELECT anio, categoria, count(DISTINCT sec_ejec) AS units,
       sum(monto_pia)::bigint AS monto_pia, sum(monto_pim)::bigint AS monto_pim,
       sum(monto_recaudado)::decimal(18, 2) AS monto_recaudado
FROM fact_income_drop
JOIN dim_time USING (id_tiempo)
JOIN dim_unit_by_name USING (id_ejecutora)
GROUP BY ALL
