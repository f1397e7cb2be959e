-- uses: dim_unit, dim_place, dim_code_names, dim_sector_pliego
-- uses: dim_generic_class, dim_specific_class
-- Every staged income line with the surrogate keys that it finds.
SELECT ano_doc::int * 100 + mes_doc AS id_tiempo, levels.id AS id_nivel_gobierno,
       sectors.id AS id_sector, holders.id AS id_pliego, id_ejecutora, id_ubigeo,
       headings.id AS id_rubro, resources.id AS id_tipo_recurso, id_generica, id_especifica,
       monto_pia, monto_pim, monto_recaudado
FROM stage_income
LEFT JOIN dim_unit USING (sec_ejec)
LEFT JOIN dim_generic_class USING (generica, subgenerica, subgenerica_det)
LEFT JOIN dim_specific_class USING (especifica, especifica_det)
LEFT JOIN dim_place
       ON codigo_departamento = departamento_ejecutora
      AND codigo_provincia = provincia_ejecutora
      AND codigo_distrito = distrito_ejecutora
LEFT JOIN dim_code_names AS levels
       ON levels.dimension = 'nivel_gobierno' AND levels.code = nivel_gobierno
LEFT JOIN dim_code_names AS headings
       ON headings.dimension = 'rubro' AND headings.code = rubro::varchar
LEFT JOIN dim_code_names AS resources
       ON resources.dimension = 'tipo_recurso' AND resources.code = tipo_recurso
LEFT JOIN dim_sector_pliego AS sectors
       ON sectors.dimension = 'sector' AND sectors.code = coalesce(sector, '0')
LEFT JOIN dim_sector_pliego AS holders
       ON holders.dimension = 'pliego' AND holders.code = coalesce(pliego, '0')
