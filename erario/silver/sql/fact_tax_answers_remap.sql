-- uses: fact_tax_answers, unit_ids_by_mode
SELECT fact_tax_answers.* REPLACE (name_id AS id_ejecutora)
FROM fact_tax_answers
JOIN unit_ids_by_mode USING (id_ejecutora)
