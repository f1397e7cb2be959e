-- uses: bronze_cells
WITH typed AS (
    SELECT table_name, column_name, value,
           CASE
               WHEN column_name IN ('sec_ejec', 'ejecutora', 'monto_pia', 'monto_pim')
                   THEN number(value AS bigint) IS NULL
               WHEN column_name IN ('monto_recaudado', 'respuesta_decimal')
                   THEN number(value AS money) IS NULL
               WHEN column_name = 'respuesta_entero'
                   THEN number(value AS int) IS NULL
               WHEN column_name SIMILAR TO 'ano_.*|.*_(doc|ejecutora|id|det)|(sub)?generica|cc..'
                    OR column_name IN ('fuente_financiamiento', 'rubro', 'especifica')
                    OR column_name IN ('periodo', 'anio')
                    OR table_name = 'tax_offices' AND column_name NOT LIKE '%nombre'
                   THEN number(value AS smallint) IS NULL
           END AS reads_as_null
    FROM bronze_cells
)
SELECT table_name, column_name, count(value) AS non_null,
       count(value) FILTER (reads_as_null) AS rejected,
       min(value) FILTER (reads_as_null) AS least_rejected
FROM typed
WHERE reads_as_null IS NOT NULL
GROUP BY ALL
