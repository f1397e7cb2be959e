-- uses: quality_profile_run
SELECT criterion, avg(score) AS avg_score, min(score) AS min_score,
       (count(*) FILTER (score >= 70))::int AS tables_passed,
       (count(*) FILTER (score < 70))::int AS tables_failed
FROM (
    SELECT table_name, criterion, score FROM quality_profile_run
    UNION SELECT table_name, 'overall', overall_score FROM quality_profile_run
)
GROUP BY ALL
