WITH importers AS (
    SELECT
        importador,
        CASE WHEN min(anio) = 2024 THEN 'entered' WHEN max(anio) = 2023 THEN 'left' ELSE 'stayed' END
            AS status,
        coalesce(sum(fob_usd) FILTER (anio = 2023), 0) AS v0,
        coalesce(sum(fob_usd) FILTER (anio = 2024), 0) AS v1
    FROM ${report/dated_lines}
    WHERE anio IN (2023, 2024)
    GROUP BY importador
)
SELECT
    importador,
    status,
    v0::DOUBLE AS fob_2023,
    v1::DOUBLE AS fob_2024,
    (v1 - v0)::DOUBLE AS change_usd,
    100 * (v1 - v0) / nullif(sum(v0) OVER (), 0) AS points
FROM importers
