SELECT
    (row_number() OVER by_value)::INTEGER AS position,
    importador,
    estado,
    ciudad,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(nro_doc) AS ops,
    count(DISTINCT pais_origen) AS n_paises
FROM customs_lines
WHERE importador IS NOT NULL AND estado IS NOT NULL AND ciudad IS NOT NULL
GROUP BY importador, estado, ciudad
WINDOW by_value AS (ORDER BY coalesce(sum(fob_usd), 0) DESC, importador, estado, ciudad)
QUALIFY position <= 20
