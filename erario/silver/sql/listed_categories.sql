SELECT unit AS sec_ejec, coalesce(min(nullif(upper(trim(categoria, ' ')), '')), '') AS categoria
FROM (SELECT number(sec_ejec AS bigint) AS unit, categoria FROM unit_categories)
WHERE unit IS NOT NULL
GROUP BY unit
