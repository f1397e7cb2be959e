-- Every cell of every bronze table.
SELECT 'income_lines' AS table_name, *
FROM income_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'tax_answers', *
FROM tax_answers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'tax_offices', *
FROM tax_offices UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'tax_questions', *
FROM tax_questions UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'tax_forms', *
FROM tax_forms UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'tax_years', *
FROM tax_years UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'survey_early', *
FROM survey_early UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'survey_late', *
FROM survey_late UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
