-- uses: bronze_columns, bronze_cells
WITH counted AS (
    SELECT table_name, column_name, position, count(cell) AS total,
           count(cell) - count(value) AS nulls,
           coalesce(100 * count(value) / nullif(count(cell), 0), 0) AS score,
           count(value) * 100 < count(cell) * 15 AS optional
    FROM bronze_columns
    LEFT JOIN (SELECT *, 1 AS cell FROM bronze_cells) USING (table_name, column_name)
    GROUP BY ALL
), judged AS (
    SELECT *, NOT optional OR bool_and(optional) OVER (PARTITION BY table_name) AS scored
    FROM counted
)
SELECT * EXCLUDE (position),
       CASE WHEN scored AND "nulls" > 0 AND row_number() OVER worst_first <= 7
            THEN (row_number() OVER worst_first)::int END AS worst_rank
FROM judged
WINDOW worst_first AS (PARTITION BY table_name, scored ORDER BY "nulls" DESC, position)
