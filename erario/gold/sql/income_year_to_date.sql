-- uses: mart_income_geo, gold_calendar
WITH dated AS (
    SELECT departamento, gold_calendar.anio, gold_calendar.mes, monto_pim, monto_recaudado
    FROM mart_income_geo
    JOIN gold_calendar USING (anio_mes)
), months AS (
    SELECT departamento, anio, mes, sum(monto_pim) AS budget,
           sum(monto_recaudado)::decimal(18, 2) AS collected
    FROM (
        FROM dated
        UNION ALL SELECT departamento, anio, unnest(range(1, 13))::tinyint, 0, 0 FROM dated
    )
    GROUP BY ALL
)
SELECT this.departamento, this.anio, this.mes, this.collected AS monto_recaudado,
       (sum(this.collected) OVER so_far)::decimal(18, 2) AS recaudado_ytd,
       (sum(this.budget) OVER so_far)::bigint AS pim_ytd,
       recaudado_ytd::double / nullif(pim_ytd, 0) AS pct_ytd,
       previous.collected AS recaudado_prev_year
FROM months AS this
LEFT JOIN months AS previous
       ON previous.departamento IS NOT DISTINCT FROM this.departamento
      AND previous.anio = this.anio - 1 AND previous.mes = this.mes
WINDOW so_far AS (PARTITION BY this.departamento, this.anio ORDER BY this.mes)
