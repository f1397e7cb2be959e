-- Every column of every bronze table, with its position.
WITH listed (table_name, names) AS (
    SELECT 'income_lines', list(column_name) FROM (DESCRIBE income_lines)
    UNION ALL SELECT 'tax_answers', list(column_name) FROM (DESCRIBE tax_answers)
    UNION ALL SELECT 'tax_offices', list(column_name) FROM (DESCRIBE tax_offices)
    UNION ALL SELECT 'tax_questions', list(column_name) FROM (DESCRIBE tax_questions)
    UNION ALL SELECT 'tax_forms', list(column_name) FROM (DESCRIBE tax_forms)
    UNION ALL SELECT 'tax_years', list(column_name) FROM (DESCRIBE tax_years)
    UNION ALL SELECT 'survey_early', list(column_name) FROM (DESCRIBE survey_early)
    UNION ALL SELECT 'survey_late', list(column_name) FROM (DESCRIBE survey_late)
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS position
FROM listed
