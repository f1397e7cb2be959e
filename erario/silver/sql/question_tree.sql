-- uses: question_chains
SELECT formulario_id, pregunta_id,
       CASE WHEN next_up = 0 THEN 'rooted'
            WHEN list_contains(chain, next_up) THEN 'cycle'
            ELSE 'orphan' END AS status,
       CASE WHEN next_up = 0 THEN chain[1] END AS root_id,
       CASE WHEN next_up = 0 THEN len(chain)::int - 1 END AS depth,
       CASE WHEN next_up = 0 THEN array_to_string(chain, '/') END AS path
FROM question_chains
QUALIFY row_number() OVER (PARTITION BY id_pregunta ORDER BY len(chain) DESC) = 1
