-- uses: bronze_values
WITH judged AS (
    SELECT *, 'numeric' AS check_name, isfinite(amount) AS fine FROM bronze_values WHERE numeric
    UNION ALL
    SELECT *, 'ubigeo', regexp_full_match(value, '[0-9]{1,6}')
    FROM bronze_values WHERE column_name ILIKE '%ubigeo%'
    UNION ALL
    SELECT *, 'year', prefix BETWEEN 1900 AND 2100 FROM bronze_values WHERE yearly
)
SELECT table_name, column_name, check_name, count(*) AS total, count(*) FILTER (fine) AS ok,
       100 * ok / total AS score
FROM judged
GROUP BY table_name, column_name, check_name
