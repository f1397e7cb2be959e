-- uses: fact_income, dim_time
SELECT *, monto_recaudado::double / nullif(monto_pim, 0) AS pct_ejecucion,
       (monto_pim - monto_recaudado)::decimal(18, 2) AS brecha
FROM (
    SELECT anio, headings.name AS rubro, resources.name AS tipo_recurso,
           generica_nombre AS generica, subgenerica_nombre AS subgenerica,
           sum(monto_pia)::bigint AS monto_pia, sum(monto_pim)::bigint AS monto_pim,
           sum(monto_recaudado)::decimal(18, 2) AS monto_recaudado
    FROM fact_income
    JOIN dim_time USING (id_tiempo)
    JOIN dim_generic_class USING (id_generica)
    JOIN dim_code_names AS headings ON headings.dimension = 'rubro' AND headings.id = id_rubro
    JOIN dim_code_names AS resources
      ON resources.dimension = 'tipo_recurso' AND resources.id = id_tipo_recurso
    GROUP BY ALL
)
