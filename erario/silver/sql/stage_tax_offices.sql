SELECT DISTINCT * REPLACE (
    number(sec_ejec AS bigint) AS sec_ejec,
    number(ano_aplicacion AS smallint) AS ano_aplicacion,
    number(departamento AS smallint) AS departamento,
    number(provincia AS smallint) AS provincia,
    number(distrito AS smallint) AS distrito,
    coalesce(municipalidad_nombre, '') AS municipalidad_nombre
)
FROM tax_offices
