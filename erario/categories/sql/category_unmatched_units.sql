-- uses: located_units
SELECT sec_ejec, ubigeo, ejecutora_nombre, IF(ubigeo IS NULL, 'no_place', 'not_listed') AS reason
FROM located_units
WHERE categoria IS NULL
