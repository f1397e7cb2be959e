-- uses: stage_tax_questions, dim_tax_form
SELECT formulario_id, pregunta_id,
       (row_number() OVER (ORDER BY id_formulario, pregunta_id))::int AS id_pregunta,
       id_formulario, pregunta_padre_id, descripcion, tipo_cuestionario_id
FROM (
    SELECT DISTINCT ON (formulario_id, pregunta_id) *
    FROM stage_tax_questions
    WHERE pregunta_id IS NOT NULL AND tipo_cuestionario_id IS NOT NULL
    ORDER BY pregunta_padre_id, descripcion, tipo_cuestionario_id
)
JOIN dim_tax_form USING (formulario_id)
