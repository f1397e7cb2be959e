-- uses: income_records, annex_catalogue
-- Every municipal unit with its earliest place and that place's category, if any.
WITH lines AS (
    SELECT *,
           printf('%02d%02d%02d', departamento_ejecutora, provincia_ejecutora, distrito_ejecutora)
                  AS ubigeo
    FROM income_records
    WHERE municipal AND sec_ejec IS NOT NULL
), units AS (
    SELECT sec_ejec, ubigeo, min(ejecutora_nombre) OVER (PARTITION BY sec_ejec) AS name
    FROM lines
    QUALIFY row_number() OVER (
        PARTITION BY sec_ejec
        ORDER BY ubigeo IS NULL, module_name,
                 departamento_ejecutora, provincia_ejecutora, distrito_ejecutora
    ) = 1
)
SELECT sec_ejec, ubigeo, replace(upper(name), chr(65533), 'N') AS ejecutora_nombre, categoria
FROM units
LEFT JOIN annex_catalogue USING (ubigeo)
