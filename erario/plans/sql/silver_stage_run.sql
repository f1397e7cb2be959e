-- uses: stage_income, stage_tax_answers, stage_tax_offices, stage_tax_questions, stage_tax_forms
-- uses: stage_tax_years, stage_survey_early, stage_survey_late, quality_uniqueness
WITH other_units AS (
    SELECT DISTINCT * EXCLUDE (module_name) FROM income_records WHERE NOT municipal
), staged (table_name, rows_out, rows_filtered) AS (
    SELECT 'income_lines', count(*), (SELECT count(*) FROM other_units) FROM stage_income
    UNION ALL SELECT 'tax_answers', count(*), 0 FROM stage_tax_answers
    UNION ALL SELECT 'tax_offices', count(*), 0 FROM stage_tax_offices
    UNION ALL SELECT 'tax_questions', count(*), 0 FROM stage_tax_questions
    UNION ALL SELECT 'tax_forms', count(*), 0 FROM stage_tax_forms
    UNION ALL SELECT 'tax_years', count(*), 0 FROM stage_tax_years
    UNION ALL SELECT 'survey_early', count(*), 0 FROM stage_survey_early
    UNION ALL SELECT 'survey_late', count(*), 0 FROM stage_survey_late
)
SELECT table_name, total AS rows_in, total - rows_filtered - rows_out AS rows_repeated,
       rows_filtered, rows_out
FROM staged
JOIN quality_uniqueness USING (table_name)
