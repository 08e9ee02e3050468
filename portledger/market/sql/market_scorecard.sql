SELECT
    p.mercado,
    perfil,
    p.cagr_pct::DOUBLE AS expected_cagr_pct,
    coalesce(sum(l.fob_usd), 0)::DOUBLE AS fob_usd,
    count(DISTINCT importador) AS n_importadores,
    coalesce(100 * sum(l.fob_usd) / ${analytics/grand_total}, 0) AS share_pct,
    g.cagr_pct AS measured_cagr_pct,
    burden_pct
FROM market_profiles AS p
LEFT JOIN customs_lines AS l ON l.pais_origen = p.mercado
LEFT JOIN ${market/market_cagr} AS g ON g.pais_origen = p.mercado
LEFT JOIN ${market/tax_burden} AS t ON t.mercado = p.mercado
GROUP BY p.mercado, perfil, p.cagr_pct, g.cagr_pct, burden_pct
