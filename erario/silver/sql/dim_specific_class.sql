-- uses: stage_income
SELECT especifica, especifica_det,
       (row_number() OVER (ORDER BY especifica, especifica_det))::int AS id_especifica,
       especifica_nombre, especifica_det_nombre
FROM (
    SELECT DISTINCT ON (especifica, especifica_det) *
    FROM stage_income
    WHERE especifica IS NOT NULL AND especifica_det IS NOT NULL
    ORDER BY especifica_nombre, especifica_det_nombre
)
