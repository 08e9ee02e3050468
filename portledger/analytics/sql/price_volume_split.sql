WITH cells AS (
    SELECT
        partida,
        sum(fob_usd) FILTER (anio = 2023) AS v0,
        sum(fob_usd) FILTER (anio = 2024) AS v1,
        sum(cantidad_litros) FILTER (anio = 2023) AS q0,
        sum(cantidad_litros) FILTER (anio = 2024) AS q1
    FROM ${report/dated_lines}
    WHERE anio IN (2023, 2024) AND price IS NOT NULL AND partida IS NOT NULL
    GROUP BY partida, pais_origen
)
SELECT
    partida,
    (coalesce(sum(v1), 0) - coalesce(sum(v0), 0))::DOUBLE AS change_usd,
    coalesce(sum((q1 - q0) * v0 / q0), 0) AS volume_usd,
    coalesce(sum(v1 - q1 * v0 / q0), 0) AS price_usd,
    coalesce(sum(v1) FILTER (v0 IS NULL), 0)::DOUBLE AS entry_usd,
    coalesce(-sum(v0) FILTER (v1 IS NULL), 0)::DOUBLE AS exit_usd
FROM cells
GROUP BY partida
