-- uses: bronze_values
SELECT table_name, column_name, count(*) AS total,
       count(*) FILTER (prefix BETWEEN 2000 AND 2030) AS ok, 100 * ok / total AS score,
       coalesce(array_to_string(
           list_sort(list(DISTINCT value) FILTER (prefix NOT BETWEEN 2000 AND 2030))[:5], '|'
       ), '') AS offenders
FROM bronze_values
WHERE yearly
GROUP BY table_name, column_name
