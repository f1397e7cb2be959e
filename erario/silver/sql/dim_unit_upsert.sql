-- uses: income_records
WITH offers AS (
    SELECT sec_ejec, module_name, min(ejecutora_nombre) AS name
    FROM income_records
    WHERE municipal AND sec_ejec IS NOT NULL
    GROUP BY ALL
), merges AS (
    SELECT *, name <> lag(name) OVER (PARTITION BY sec_ejec ORDER BY module_name) AS renamed
    FROM offers
)
SELECT sec_ejec, row_number() OVER (ORDER BY min(module_name), sec_ejec) AS id_ejecutora,
       arg_max(name, module_name) AS ejecutora_nombre,
       min(module_name) AS first_module, max(module_name) AS last_module,
       (count(*) FILTER (renamed))::int AS name_changes
FROM merges
GROUP BY sec_ejec
