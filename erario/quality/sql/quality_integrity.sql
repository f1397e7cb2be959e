-- uses: quality_completeness
SELECT table_name, column_name, total, "nulls", score
FROM quality_completeness
WHERE regexp_matches(lower(column_name), 'id|codigo|ubigeo|sec_ejec|ccdd|ccpp|ccdi')
