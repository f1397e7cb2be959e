-- uses: bronze_columns, bronze_values
WITH numbers AS (
    SELECT table_name, column_name, position, amount,
           abs(amount - avg(amount) OVER whole) > 3 * stddev_samp(amount) OVER whole AS far
    FROM bronze_columns
    LEFT JOIN (FROM bronze_values WHERE isfinite(amount)) USING (table_name, column_name)
    WHERE regexp_matches(lower(column_name),
        'monto|pia|pim|recaudado|importe|saldo|anio|año|ano|mes|cod|sec|rubro|pliego')
    WINDOW whole AS (PARTITION BY table_name, column_name)
), counted AS (
    SELECT table_name, column_name, position, count(amount) AS parsed, avg(amount) AS mean,
           stddev_samp(amount) AS stddev,
           IF(count(amount) < 3 OR min(amount) = max(amount), 0, count(*) FILTER (far)) AS outliers
    FROM numbers
    GROUP BY ALL
)
SELECT * EXCLUDE (position), coalesce(100 * (parsed - outliers) / nullif(parsed, 0), 100) AS score,
       row_number() OVER (PARTITION BY table_name ORDER BY position) <= 10 AS scored
FROM counted
