SELECT
    anio,
    formulacion,
    count(DISTINCT brand_id) AS n_brands,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    coalesce(sum(cantidad_litros), 0)::DOUBLE AS cantidad_litros,
    coalesce(100 * sum(fob_usd) / nullif(sum(sum(fob_usd)) OVER (PARTITION BY anio), 0), 0) AS share_pct
FROM ${market/branded_lines} JOIN competitor_brands USING (brand_id)
WHERE anio IS NOT NULL
GROUP BY anio, formulacion
