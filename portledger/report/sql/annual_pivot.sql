WITH years AS (
    SELECT anio, coalesce(sum(fob_usd), 0) AS amount
    FROM ${report/dated_lines}
    WHERE anio IS NOT NULL
    GROUP BY anio
)
SELECT
    anio,
    round_even(amount * 100, 0) / 100 AS fob_usd,
    round_even(10000 * (amount - previous) / nullif(previous, 0), 0) / 100 AS yoy_pct
FROM (SELECT *, lag(amount) OVER (ORDER BY anio) AS previous FROM years)
