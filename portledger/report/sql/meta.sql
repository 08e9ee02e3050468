WITH cents AS (
    SELECT
        round_even(coalesce(sum(fob_usd), 0) * 100, 0) AS overall,
        round_even(coalesce(sum(fob_usd) FILTER (partida LIKE '2206%'), 0) * 100, 0) AS fermented,
        round_even(coalesce(sum(fob_usd) FILTER (partida LIKE '2208%'), 0) * 100, 0) AS distilled,
        count(*) AS total_ops,
        count(DISTINCT pais_origen) AS n_paises,
        count(DISTINCT importador) AS n_importadores
    FROM customs_lines
)
SELECT
    overall / 100 AS total_fob_usd,
    total_ops,
    n_paises,
    n_importadores,
    '2022-01 / 2026-04' AS periodo,
    fermented / 100 AS fob_fermentadas,
    distilled / 100 AS fob_destilados,
    coalesce(round_even(1000 * fermented / nullif(overall, 0), 0) / 10, 0) AS pct_fermentadas,
    coalesce(round_even(1000 * distilled / nullif(overall, 0), 0) / 10, 0) AS pct_destilados
FROM cents
