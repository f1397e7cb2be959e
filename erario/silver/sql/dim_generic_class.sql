-- uses: stage_income
SELECT generica, subgenerica, subgenerica_det,
       (row_number() OVER (ORDER BY generica, subgenerica, subgenerica_det))::int AS id_generica,
       generica_nombre, subgenerica_nombre, subgenerica_det_nombre
FROM (
    SELECT DISTINCT ON (generica, subgenerica, subgenerica_det) *
    FROM stage_income
    WHERE generica IS NOT NULL AND subgenerica IS NOT NULL AND subgenerica_det IS NOT NULL
    ORDER BY generica_nombre, subgenerica_nombre, subgenerica_det_nombre
)
