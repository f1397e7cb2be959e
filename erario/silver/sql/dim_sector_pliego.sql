-- uses: stage_income
WITH offers (dimension, code, name) AS (
    SELECT 'sector', sector, sector_nombre FROM stage_income WHERE sector <> '0'
    UNION SELECT 'pliego', pliego, pliego_nombre FROM stage_income WHERE pliego <> '0'
    UNION SELECT unnest(['sector', 'pliego']), '0', 'Desconocido'
)
SELECT dimension, code, (row_number() OVER (PARTITION BY dimension ORDER BY code))::int AS id,
       min(name) AS name
FROM offers
WHERE name IS NOT NULL
GROUP BY dimension, code
