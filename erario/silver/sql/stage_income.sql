-- uses: income_records
SELECT DISTINCT * EXCLUDE (module_name, municipal) FROM income_records WHERE municipal
