-- uses: described_units, listed_categories
SELECT sec_ejec, row_number() OVER (ORDER BY sec_ejec) AS id_ejecutora, ejecutora,
       ejecutora_nombre, coalesce(categoria, '') AS categoria
FROM described_units
LEFT JOIN listed_categories USING (sec_ejec)
