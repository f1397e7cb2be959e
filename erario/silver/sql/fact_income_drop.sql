-- uses: fact_income, unit_ids_by_mode
SELECT fact_income.* REPLACE (name_id AS id_ejecutora)
FROM fact_income
JOIN unit_ids_by_mode USING (id_ejecutora)
WHERE canonical
