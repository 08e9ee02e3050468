WITH importers AS (
    SELECT anio, count(DISTINCT mes) AS n_months, coalesce(sum(fob_usd), 0) AS amount
    FROM ${report/dated_lines}
    WHERE in_period AND anio <= 2025 AND importador IS NOT NULL
    GROUP BY anio, importador
)
SELECT
    anio,
    CASE
        WHEN n_months >= 10 THEN 'monthly'
        WHEN n_months >= 4 THEN 'regular'
        WHEN n_months >= 2 THEN 'occasional'
        ELSE 'once'
    END AS habit,
    count(*) AS n_importadores,
    sum(amount)::DOUBLE AS fob_usd,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY anio) AS importers_pct,
    coalesce(100 * sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY anio), 0), 0) AS value_pct
FROM importers
GROUP BY anio, habit
