SELECT
    anio,
    mes,
    categoria,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(nro_doc) AS ops,
    coalesce(sum(peso_kg), 0)::DOUBLE AS peso_kg,
    fecha
FROM ${report/dated_lines}
WHERE anio IS NOT NULL AND mes IS NOT NULL
GROUP BY anio, mes, categoria, fecha
