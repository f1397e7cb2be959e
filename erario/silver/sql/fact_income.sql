-- uses: keyed_income
SELECT * FROM keyed_income WHERE COLUMNS(* EXCLUDE (id_sector, id_pliego)) IS NOT NULL
