-- uses: unit_canonical_bridge
WITH capital AS (
    SELECT sec_ejec FROM stage_income WHERE upper(trim(departamento_ejecutora_nombre, ' ')) = 'LIMA'
)
SELECT ejecutora_nombre, row_number() OVER (ORDER BY sec_ejec) AS id_ejecutora, sec_ejec, ejecutora,
       CASE WHEN sec_ejec IN (SELECT sec_ejec FROM capital) THEN 'C' ELSE 'G' END AS categoria
FROM described_units
JOIN unit_canonical_bridge USING (sec_ejec)
WHERE sec_ejec = sec_ejec_canon
