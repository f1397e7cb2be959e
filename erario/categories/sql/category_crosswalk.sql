-- uses: located_units
SELECT sec_ejec, ubigeo, categoria FROM located_units WHERE categoria IS NOT NULL
