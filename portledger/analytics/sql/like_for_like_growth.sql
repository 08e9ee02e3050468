WITH years AS (
    SELECT anio, categoria, coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd
    FROM ${report/dated_lines}
    WHERE mes BETWEEN 1 AND 4 AND anio IS NOT NULL
    GROUP BY anio, categoria
)
SELECT y.*, p.fob_usd AS previous_usd, 100 * (y.fob_usd / nullif(p.fob_usd, 0) - 1) AS yoy_pct
FROM years AS y LEFT JOIN years AS p ON p.categoria = y.categoria AND p.anio = y.anio - 1
