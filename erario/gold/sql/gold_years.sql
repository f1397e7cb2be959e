-- uses: dim_time
SELECT DISTINCT anio FROM dim_time WHERE anio BETWEEN 2000 AND 2100
