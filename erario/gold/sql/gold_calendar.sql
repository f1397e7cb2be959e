-- uses: gold_years
WITH years AS (SELECT unnest(generate_series(min(anio), max(anio))) AS y FROM gold_years),
     months AS (SELECT y, unnest(generate_series(1, 12)) AS m FROM years)
SELECT (y * 100 + m)::int AS anio_mes, y::smallint AS anio, m::tinyint AS mes,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][m] AS nombre_mes,
       ((m + 2) // 3)::tinyint AS trimestre, make_date(y, m, 1) AS fecha_inicio_mes
FROM months
