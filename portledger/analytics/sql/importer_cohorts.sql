WITH counted AS (
    SELECT *, min(anio) OVER (PARTITION BY importador) AS cohort
    FROM ${report/dated_lines}
    WHERE importador IS NOT NULL AND anio BETWEEN 2022 AND 2026
), grid AS (
    SELECT
        cohort,
        unnest(generate_series(cohort, 2026))::INTEGER AS anio,
        count(DISTINCT importador) AS cohort_size
    FROM counted
    GROUP BY cohort
)
SELECT
    cohort,
    anio,
    cohort_size,
    count(DISTINCT importador) AS n_active,
    100 * count(DISTINCT importador) / cohort_size AS retention_pct,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd
FROM grid LEFT JOIN counted USING (cohort, anio)
GROUP BY cohort, anio, cohort_size
