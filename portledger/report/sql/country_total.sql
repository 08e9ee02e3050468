SELECT
    (row_number() OVER by_value)::INTEGER AS position,
    pais_origen,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(nro_doc) AS ops
FROM customs_lines
WHERE pais_origen IS NOT NULL
GROUP BY pais_origen
WINDOW by_value AS (ORDER BY coalesce(sum(fob_usd), 0) DESC, pais_origen)
QUALIFY position <= 20
