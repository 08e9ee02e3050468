SELECT
    anio,
    partida,
    count(*) AS n_lines,
    quantile_cont(price, 0.25) AS p25,
    quantile_cont(price, 0.5) AS p50,
    quantile_cont(price, 0.75) AS p75,
    sum(fob_usd) / sum(cantidad_litros) AS usd_per_litre
FROM ${report/dated_lines}
WHERE price IS NOT NULL AND anio IS NOT NULL AND partida IS NOT NULL
GROUP BY anio, partida
