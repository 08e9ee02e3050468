SELECT
    (row_number() OVER by_value)::INTEGER AS position,
    producto,
    categoria,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(nro_doc) AS ops
FROM ${report/named_lines}
GROUP BY producto, categoria
WINDOW by_value AS (ORDER BY coalesce(sum(fob_usd), 0) DESC, producto, categoria)
QUALIFY position <= 20
