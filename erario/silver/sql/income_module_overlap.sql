-- uses: income_records
SELECT ano_doc, first_module, last_module, count(*) AS line_count,
       sum(monto_recaudado)::decimal(18, 2) AS monto_recaudado
FROM (
    SELECT * EXCLUDE (module_name), min(module_name) AS first_module,
           max(module_name) AS last_module
    FROM income_records
    WHERE municipal
    GROUP BY ALL
)
GROUP BY ALL
