-- uses: mart_property_tax
SELECT DISTINCT municipalidad, formulario_titulo FROM mart_property_tax
