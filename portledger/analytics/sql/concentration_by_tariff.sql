WITH shares AS (
    SELECT
        anio,
        partida,
        importador,
        sum(fob_usd) AS amount,
        100 * sum(fob_usd) / sum(sum(fob_usd)) OVER market AS share,
        row_number() OVER (market ORDER BY sum(fob_usd) DESC, importador) AS place
    FROM ${report/dated_lines}
    WHERE anio IS NOT NULL AND partida IS NOT NULL AND importador IS NOT NULL
    GROUP BY anio, partida, importador
    HAVING sum(fob_usd) > 0
    WINDOW market AS (PARTITION BY anio, partida)
)
SELECT
    anio,
    partida,
    count(*) AS n_importadores,
    sum(amount)::DOUBLE AS fob_usd,
    arg_min(importador, place) AS leader,
    sum(share) FILTER (place <= 3) AS top_three_pct,
    sum(share * share) AS hhi
FROM shares
GROUP BY anio, partida
