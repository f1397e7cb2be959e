-- uses: stage_tax_forms
SELECT formulario_id, (row_number() OVER (ORDER BY formulario_id))::int AS id_formulario,
       titulo, sub_titulo AS subtitulo, abreviatura, clasificacion, tipo_formulario
FROM (
    SELECT DISTINCT ON (formulario_id) *
    FROM stage_tax_forms
    WHERE formulario_id IS NOT NULL
    ORDER BY titulo, sub_titulo, abreviatura, clasificacion, tipo_formulario
)
