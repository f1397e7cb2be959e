WITH counted (table_name, total, unique_rows) AS (
    SELECT 'income_lines', count(*), count(DISTINCT whole) FROM income_lines AS whole
    UNION ALL SELECT 'tax_answers', count(*), count(DISTINCT whole) FROM tax_answers AS whole
    UNION ALL SELECT 'tax_offices', count(*), count(DISTINCT whole) FROM tax_offices AS whole
    UNION ALL SELECT 'tax_questions', count(*), count(DISTINCT whole) FROM tax_questions AS whole
    UNION ALL SELECT 'tax_forms', count(*), count(DISTINCT whole) FROM tax_forms AS whole
    UNION ALL SELECT 'tax_years', count(*), count(DISTINCT whole) FROM tax_years AS whole
    UNION ALL SELECT 'survey_early', count(*), count(DISTINCT whole) FROM survey_early AS whole
    UNION ALL SELECT 'survey_late', count(*), count(DISTINCT whole) FROM survey_late AS whole
)
SELECT *, total - unique_rows AS duplicate_rows,
       coalesce(100 * unique_rows / nullif(total, 0), 100) AS score
FROM counted
