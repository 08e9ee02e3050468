SELECT
    count(*) AS n_rows,
    count(DISTINCT partida) AS n_partidas,
    first(fecha ORDER BY anio, mes) FILTER (anio IS NOT NULL AND mes BETWEEN 1 AND 12) AS first_fecha,
    last(fecha ORDER BY anio, mes) FILTER (anio IS NOT NULL AND mes BETWEEN 1 AND 12) AS last_fecha,
    count(*) FILTER (NOT in_period) AS n_outside
FROM ${report/dated_lines}
