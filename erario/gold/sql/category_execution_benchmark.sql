-- uses: mart_income_unit
SELECT *, count(*) OVER same_category AS peers,
       rank() OVER (same_category ORDER BY monto_recaudado DESC) AS peer_rank,
       median(pct_ejecucion) OVER same_category AS peer_median_pct
FROM (
    SELECT anio, sec_ejec, categoria, sum(monto_recaudado)::decimal(18, 2) AS monto_recaudado,
           sum(monto_recaudado)::double / nullif(sum(monto_pim), 0) AS pct_ejecucion
    FROM mart_income_unit
    GROUP BY ALL
)
WINDOW same_category AS (PARTITION BY anio, categoria)
