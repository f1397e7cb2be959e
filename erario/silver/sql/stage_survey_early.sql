SELECT DISTINCT * REPLACE (
    number(anio AS smallint) AS anio,
    number(ccdd AS smallint) AS ccdd,
    number(ccpp AS smallint) AS ccpp,
    number(ccdi AS smallint) AS ccdi
)
FROM survey_early
