SELECT
    fecha,
    coalesce(sum(fob_usd) FILTER (partida LIKE '2206%'), 0)::DOUBLE AS fob_fermentadas,
    coalesce(sum(fob_usd) FILTER (partida LIKE '2208%'), 0)::DOUBLE AS fob_destilados,
    coalesce(sum(fob_usd) FILTER (categoria = 'Otros'), 0)::DOUBLE AS fob_otros,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(nro_doc) AS ops
FROM ${analytics/period_months} LEFT JOIN ${report/dated_lines} USING (fecha)
GROUP BY fecha
