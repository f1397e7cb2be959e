-- Every raw income line with repaired types, and whether it belongs to a municipality.
SELECT * REPLACE (
           number(ano_doc AS smallint) AS ano_doc,
           number(mes_doc AS smallint) AS mes_doc,
           number(sec_ejec AS bigint) AS sec_ejec,
           number(ejecutora AS bigint) AS ejecutora,
           number(departamento_ejecutora AS smallint) AS departamento_ejecutora,
           number(provincia_ejecutora AS smallint) AS provincia_ejecutora,
           number(distrito_ejecutora AS smallint) AS distrito_ejecutora,
           number(fuente_financiamiento AS smallint) AS fuente_financiamiento,
           number(rubro AS smallint) AS rubro,
           number(generica AS smallint) AS generica,
           number(subgenerica AS smallint) AS subgenerica,
           number(subgenerica_det AS smallint) AS subgenerica_det,
           number(especifica AS smallint) AS especifica,
           number(especifica_det AS smallint) AS especifica_det,
           coalesce(number(monto_pia AS bigint), 0) AS monto_pia,
           coalesce(number(monto_pim AS bigint), 0) AS monto_pim,
           coalesce(number(monto_recaudado AS money), 0) AS monto_recaudado
       ),
       (upper(nivel_gobierno_nombre) LIKE '%LOCAL%'
        AND upper(ejecutora_nombre) LIKE '%MUNICIPALIDAD%'
        AND upper(ejecutora_nombre) NOT LIKE '%MANCOMUNIDAD%') IS TRUE AS municipal
FROM income_lines
