-- uses: bronze_values
WITH judged AS (
    SELECT *, 'year' AS check_name, prefix BETWEEN 1900 AND 2100 AS fine
    FROM bronze_values WHERE yearly
    UNION ALL
    SELECT *, 'code_range', prefix BETWEEN 1 AND IF(lower(column_name) = 'ccdd', 25, 99)
    FROM bronze_values WHERE lower(column_name) IN ('ccdd', 'ccpp', 'ccdi')
)
SELECT table_name, column_name, check_name, count(*) AS total, count(*) FILTER (fine) AS ok,
       100 * ok / total AS score
FROM judged
GROUP BY table_name, column_name, check_name
