WITH records AS (
    SELECT 'meta' AS layer, 1 AS position, to_json(r) AS record FROM ${report/meta} AS r
    UNION ALL
    SELECT 'monthly', row_number() OVER (ORDER BY anio, mes, categoria), to_json(r)
    FROM ${report/monthly} AS r
    UNION ALL
    SELECT 'annual', row_number() OVER (ORDER BY anio, categoria), to_json(r)
    FROM ${report/annual} AS r
    UNION ALL
    SELECT 'annual_pivot', row_number() OVER (ORDER BY anio), to_json(r)
    FROM ${report/annual_pivot} AS r
    UNION ALL SELECT 'country_total', position, to_json(r) FROM ${report/country_total} AS r
    UNION ALL SELECT 'country_cat', position, to_json(r) FROM ${report/country_cat} AS r
    UNION ALL SELECT 'importer', position, to_json(r) FROM ${report/importer} AS r
    UNION ALL SELECT 'product', position, to_json(r) FROM ${report/product} AS r
    UNION ALL SELECT 'aduana', position, to_json(r) FROM ${report/aduana} AS r
    UNION ALL SELECT 'estado', position, to_json(r) FROM ${report/estado} AS r
), scalars AS (
    SELECT layer, position, name, json_extract(record, name) AS scalar
    FROM (SELECT *, unnest(json_keys(record)) AS name FROM records)
    WHERE name <> 'position'
)
SELECT
    layer,
    position::INTEGER AS position,
    CASE name
        WHEN 'anio' THEN 'AÑO_FULL'
        WHEN 'mes' THEN 'MES'
        WHEN 'categoria' THEN 'CATEGORIA'
        WHEN 'producto' THEN 'PRODUCTO_CLEAN'
        WHEN 'pais_origen' THEN 'PAÍS DE ORIGEN'
        WHEN 'importador' THEN 'IMPORTADOR'
        WHEN 'estado' THEN 'ESTADO DEL IMPORTADOR'
        WHEN 'ciudad' THEN 'CIUDAD DEL IMPORTADOR'
        WHEN 'aduana' THEN 'ADUANA, ESTADO, PUERTO'
        WHEN 'fob_usd' THEN if(layer = 'annual_pivot', 'FOB USD', name)
        ELSE name
    END AS field,
    CASE WHEN json_type(scalar) = 'VARCHAR' THEN json_extract_string(scalar, '$') END AS text_value,
    CASE WHEN json_type(scalar) <> 'VARCHAR' THEN scalar::DOUBLE END AS number_value
FROM scalars
