-- uses: dim_place
SELECT id_ubigeo, codigo_departamento, departamento, codigo_provincia, provincia,
       codigo_distrito, distrito,
       lpad(codigo_departamento::varchar, 2, '0') || lpad(codigo_provincia::varchar, 2, '0')
           || lpad(codigo_distrito::varchar, 2, '0') AS ubigeo
FROM dim_place
