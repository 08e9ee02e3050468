WITH strengths AS (
    SELECT
        *,
        regexp_extract_all(producto_raw, '[0-9]+([.,][0-9]+)?( *%)?') AS numbers,
        replace(rtrim(list_filter(numbers, lambda n: suffix(n, '%'))[1], ' %'), ',', '.')::DOUBLE
            AS strength
    FROM ${report/dated_lines}
    WHERE price IS NOT NULL
)
SELECT
    categoria,
    CASE WHEN strength <= 100 THEN floor(strength)::INTEGER END AS abv_band,
    count(*) AS n_lines,
    sum(fob_usd)::DOUBLE AS fob_usd,
    sum(cantidad_litros)::DOUBLE AS cantidad_litros,
    sum(fob_usd) / sum(cantidad_litros) AS usd_per_litre
FROM strengths
GROUP BY ALL
