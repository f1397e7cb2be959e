-- uses: described_units
SELECT sec_ejec, min(sec_ejec) OVER (PARTITION BY ejecutora_nombre) AS sec_ejec_canon
FROM described_units
