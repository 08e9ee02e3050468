SELECT
    (row_number() OVER by_value)::INTEGER AS position,
    estado,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(nro_doc) AS ops
FROM customs_lines
WHERE estado IS NOT NULL
GROUP BY estado
WINDOW by_value AS (ORDER BY coalesce(sum(fob_usd), 0) DESC, estado)
QUALIFY position <= 10
