SELECT
    anio,
    categoria,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(nro_doc) AS ops,
    count(DISTINCT pais_origen) AS n_paises,
    count(DISTINCT importador) AS n_importadores
FROM ${report/dated_lines}
WHERE anio IS NOT NULL
GROUP BY anio, categoria
