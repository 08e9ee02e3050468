SELECT
    nro_doc,
    count(*) AS n_lines,
    count(DISTINCT partida) AS n_partidas,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    coalesce(sum(cantidad_litros), 0)::DOUBLE AS cantidad_litros,
    max(peso_kg)::DOUBLE AS peso_kg,
    greatest(
        count(DISTINCT anio), count(DISTINCT mes), count(DISTINCT importador),
        count(DISTINCT aduana), count(DISTINCT peso_kg)
    ) > 1 AS conflicting
FROM ${report/dated_lines}
WHERE nro_doc IS NOT NULL
GROUP BY nro_doc
