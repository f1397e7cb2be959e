-- uses: quality_accuracy, quality_completeness, quality_consistency, quality_integrity
-- uses: quality_reasonableness, quality_timeliness, quality_uniqueness, quality_validity
WITH results (table_name, criterion, result) AS (
    SELECT table_name, 'accuracy', score FROM quality_accuracy WHERE scored
    UNION ALL SELECT table_name, 'completeness', score FROM quality_completeness WHERE scored
    UNION ALL SELECT table_name, 'consistency', score FROM quality_consistency
    UNION ALL SELECT table_name, 'integrity', score FROM quality_integrity
    UNION ALL SELECT table_name, 'reasonableness', score FROM quality_reasonableness
    UNION ALL SELECT table_name, 'timeliness', score FROM quality_timeliness
    UNION ALL SELECT table_name, 'uniqueness', score FROM quality_uniqueness
    UNION ALL SELECT table_name, 'validity', score FROM quality_validity
    UNION ALL
    SELECT table_name,
           unnest(['accuracy', 'completeness', 'consistency', 'integrity', 'reasonableness',
                   'timeliness', 'uniqueness', 'validity']),
           NULL
    FROM quality_uniqueness
), criteria AS (
    SELECT table_name, criterion, count(result)::int AS checks,
           (count(*) FILTER (result >= 70))::int AS checks_passed,
           coalesce(avg(result), 100) AS score
    FROM results
    GROUP BY ALL
)
SELECT *, avg(score) OVER (PARTITION BY table_name) AS overall_score, overall_score >= 70 AS passed
FROM criteria
