-- uses: dim_unit
SELECT ejecutora_nombre, count(*) AS units, min(sec_ejec) AS lowest_sec_ejec,
       count(DISTINCT nullif(categoria, '')) AS categories
FROM dim_unit
GROUP BY ALL
HAVING count(*) > 1
