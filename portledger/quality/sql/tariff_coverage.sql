SELECT
    partida,
    tipo_producto,
    count(*) AS registros,
    row_number() OVER (ORDER BY count(*) DESC, partida NULLS LAST)::INTEGER AS position
FROM ${report/named_lines}
GROUP BY partida, tipo_producto
