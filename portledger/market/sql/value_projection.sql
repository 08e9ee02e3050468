SELECT pais_origen, anio::INTEGER AS anio, v1 * pow(v1 / v0, (anio - 2025) / 3) AS projected_usd
FROM (SELECT *, unnest(generate_series(2026, 2034)) AS anio FROM ${market/market_cagr})
WHERE v0 > 0 AND v1 >= 0
