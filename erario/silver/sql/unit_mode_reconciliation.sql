-- uses: fact_income_drop, fact_income_remap, fact_tax_answers_remap
SELECT 'legacy' AS mode, (SELECT count(*) FROM dim_unit) AS units, count(*) AS income_rows,
       coalesce(sum(monto_recaudado), 0)::decimal(18, 2) AS monto_recaudado,
       (SELECT count(*) FROM fact_tax_answers) AS answer_rows
FROM fact_income
UNION ALL
SELECT 'drop', (SELECT count(*) FROM dim_unit_by_name), count(*),
       coalesce(sum(monto_recaudado), 0)::decimal(18, 2),
       (SELECT count(*) FILTER (canonical)
        FROM fact_tax_answers JOIN unit_ids_by_mode USING (id_ejecutora))
FROM fact_income_drop
UNION ALL
SELECT 'remap', (SELECT count(*) FROM dim_unit_by_name), count(*),
       coalesce(sum(monto_recaudado), 0)::decimal(18, 2),
       (SELECT count(*) FROM fact_tax_answers_remap)
FROM fact_income_remap
