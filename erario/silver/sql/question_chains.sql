-- uses: dim_tax_question
-- For each question, one row per step up its chain of parents.
WITH RECURSIVE chains AS (
    SELECT id_pregunta, formulario_id, pregunta_id, [pregunta_id] AS chain,
           pregunta_padre_id AS next_up
    FROM dim_tax_question
    UNION ALL
    SELECT chains.id_pregunta, chains.formulario_id, chains.pregunta_id,
           list_prepend(next_up, chain), parent.pregunta_padre_id
    FROM chains
    JOIN dim_tax_question AS parent
      ON parent.formulario_id = chains.formulario_id AND parent.pregunta_id = next_up
    WHERE next_up <> 0 AND NOT list_contains(chain, next_up)
)
SELECT * FROM chains
