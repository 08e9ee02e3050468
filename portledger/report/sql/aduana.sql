SELECT
    (row_number() OVER by_value)::INTEGER AS position,
    aduana,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(nro_doc) AS ops
FROM customs_lines
WHERE aduana IS NOT NULL
GROUP BY aduana
WINDOW by_value AS (ORDER BY coalesce(sum(fob_usd), 0) DESC, aduana)
QUALIFY position <= 10
