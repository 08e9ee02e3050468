SELECT
    b.*,
    count(row_id) AS n_lines,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(DISTINCT importador) AS n_importadores,
    sum(fob_usd) FILTER (price IS NOT NULL) / sum(cantidad_litros) FILTER (price IS NOT NULL)
        AS usd_per_litre
FROM competitor_brands AS b LEFT JOIN ${market/branded_lines} USING (brand_id)
GROUP BY ALL
