SELECT DISTINCT
    number(ano_aplicacion AS smallint) AS ano_aplicacion,
    number(ano_aplicacion_inicio AS smallint) AS ano_aplicacion_inicio,
    number(ano_aplicacion_fin AS smallint) AS ano_aplicacion_fin
FROM tax_years
