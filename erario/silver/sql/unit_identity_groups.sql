-- uses: stage_income, stage_tax_offices
WITH RECURSIVE names AS (
    SELECT DISTINCT sec_ejec, nullif(upper(trim(ejecutora_nombre, ' ')), '') AS name
    FROM (
        SELECT sec_ejec, ejecutora_nombre FROM stage_income
        UNION SELECT sec_ejec, municipalidad_nombre FROM stage_tax_offices
    )
    WHERE sec_ejec IS NOT NULL
), reached AS (
    SELECT sec_ejec, sec_ejec AS other FROM names
    UNION
    SELECT reached.sec_ejec, theirs.sec_ejec
    FROM reached
    JOIN names AS ours ON ours.sec_ejec = reached.other
    JOIN names AS theirs ON theirs.name = ours.name
)
SELECT sec_ejec, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
