-- uses: dim_unit, dim_unit_by_name
-- Each unit's id in legacy mode beside the id of its name in the other two modes.
SELECT unit.id_ejecutora, named.id_ejecutora AS name_id, unit.sec_ejec = named.sec_ejec AS canonical
FROM dim_unit AS unit
JOIN dim_unit_by_name AS named USING (ejecutora_nombre)
