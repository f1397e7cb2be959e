-- uses: bronze_values
WITH judged AS (
    SELECT *, 'not_negative' AS check_name, amount < 0 AS problem FROM bronze_values WHERE numeric
    UNION ALL
    SELECT *, 'not_blank', trim(value, ' ') = ''
    FROM bronze_values WHERE regexp_matches(lower(column_name), 'cod|rubro|pliego|sector|tipo')
    UNION ALL
    SELECT *, 'year_range', (prefix BETWEEN 2000 AND 2030) IS NOT TRUE
    FROM bronze_values WHERE yearly
)
SELECT table_name, column_name, check_name, count(*) AS total,
       count(*) FILTER (problem) AS problems, 100 * (total - problems) / total AS score
FROM judged
GROUP BY table_name, column_name, check_name
HAVING check_name <> 'not_blank' OR problems > 0
