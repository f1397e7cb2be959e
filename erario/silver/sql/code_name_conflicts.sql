-- uses: income_records
WITH named AS (
    SELECT unnest(['nivel_gobierno', 'sector', 'pliego', 'rubro', 'tipo_recurso',
                   'fuente_financiamiento', 'generica', 'especifica']) AS dimension,
           unnest([nivel_gobierno, sector, pliego, rubro::varchar, tipo_recurso,
                   fuente_financiamiento::varchar,
                   generica || '.' || subgenerica || '.' || subgenerica_det,
                   especifica || '.' || especifica_det]) AS code,
           unnest([[nivel_gobierno_nombre], [sector_nombre], [pliego_nombre], [rubro_nombre],
                   [tipo_recurso_nombre], [fuente_financiamiento_nombre],
                   [generica_nombre, subgenerica_nombre, subgenerica_det_nombre],
                   [especifica_nombre, especifica_det_nombre]]) AS levels
    FROM income_records
    WHERE municipal
), counted AS (
    SELECT *, count(*) AS lines FROM named
    WHERE code IS NOT NULL AND list_count(levels) > 0
    GROUP BY ALL
), spelled AS (
    SELECT *, array_to_string([coalesce(level, '?') FOR level IN levels], ' / ') AS name FROM counted
)
SELECT dimension, code, count(*) AS names,
       IF(dimension IN ('sector', 'pliego') AND code = '0', 'Desconocido',
          first(name ORDER BY levels)) AS shown_name,
       first(name ORDER BY lines DESC, levels) AS commonest_name, sum(lines)::bigint AS line_count
FROM spelled
GROUP BY dimension, code
HAVING count(*) > 1
