SELECT
    (15 - grouping(anio, categoria, pais_origen, importador))::INTEGER AS filters,
    anio,
    categoria,
    pais_origen,
    importador,
    count(*) AS n_lines,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(nro_doc) AS ops
FROM ${report/dated_lines}
GROUP BY CUBE (anio, categoria, pais_origen, importador)
HAVING count(*) > 0
