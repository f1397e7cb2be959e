WITH stages AS (
    SELECT unnest(['income_lines', 'tax_answers', 'tax_offices', 'tax_questions', 'tax_forms',
                   'tax_years', 'survey_early', 'survey_late']) AS stage_name
), totals AS (
    SELECT stage_name, coalesce(sum(row_count), 0)::bigint AS current_total
    FROM stages
    LEFT JOIN manifest_entries
           ON layer = 'bronze' AND source_name = split_part(stage_name, '_', 1)
          AND starts_with(entry_name, stage_name)
    GROUP BY ALL
), compared AS (
    SELECT stage_name, current_total, bronze_row_count_total AS recorded_total,
           CASE WHEN entry_name IS NULL THEN 'unregistered'
                WHEN bronze_row_count_total = current_total THEN 'unchanged'
                ELSE 'changed' END AS status
    FROM totals
    LEFT JOIN manifest_entries ON layer = 'stage' AND entry_name = stage_name
)
SELECT *, bool_and(status = 'unchanged') OVER () AS all_unchanged FROM compared
