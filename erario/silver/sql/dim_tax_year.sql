-- uses: stage_tax_years
SELECT ano_aplicacion, (row_number() OVER (ORDER BY ano_aplicacion))::int AS id_anio_aplicacion,
       coalesce(ano_aplicacion_inicio, 0)::int AS ano_aplicacion_inicio,
       coalesce(ano_aplicacion_fin, 0)::int AS ano_aplicacion_fin,
       0 AS fecha_cierre, 0 AS fecha_pres_oficio, 0 AS fecha_ini_cierre, 0 AS fecha_ing
FROM (
    SELECT DISTINCT ON (ano_aplicacion) *
    FROM stage_tax_years
    WHERE ano_aplicacion IS NOT NULL
    ORDER BY ano_aplicacion_inicio, ano_aplicacion_fin
)
