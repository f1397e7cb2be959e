-- uses: bronze_cells
-- The non-null cells, with their column's roles and what can be read from them.
SELECT *,
       regexp_matches(lower(column_name),
           'monto|pia|pim|recaudado|importe|saldo|anio|año|ano|mes|cod|sec|rubro|pliego'
       ) AS numeric,
       regexp_matches(lower(column_name), 'anio|año|ano|year') AS yearly,
       CASE WHEN numeric THEN number(value AS double) END AS amount,
       CASE WHEN regexp_full_match(trim(left(value, 4), ' '), '[+-]?[0-9]+')
            THEN left(value, 4)::int END AS prefix
FROM bronze_cells
WHERE value IS NOT NULL
