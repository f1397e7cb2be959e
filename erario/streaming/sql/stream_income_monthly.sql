-- uses: stage_income
SELECT sec_ejec, ano_doc, mes_doc, count(*) AS line_count,
       sum(monto_pia)::bigint AS monto_pia, sum(monto_pim)::bigint AS monto_pim,
       sum(monto_recaudado)::decimal(18, 2) AS monto_recaudado
FROM stage_income
WHERE sec_ejec IS NOT NULL AND ano_doc IS NOT NULL AND mes_doc IS NOT NULL
GROUP BY ALL
