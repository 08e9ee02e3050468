SELECT *, CASE WHEN v0 > 0 AND v1 >= 0 THEN 100 * (cbrt(v1 / v0) - 1) END AS cagr_pct
FROM (
    SELECT
        pais_origen,
        coalesce(sum(fob_usd) FILTER (anio = 2022), 0)::DOUBLE AS v0,
        coalesce(sum(fob_usd) FILTER (anio = 2025), 0)::DOUBLE AS v1
    FROM ${report/dated_lines}
    WHERE pais_origen IS NOT NULL
    GROUP BY pais_origen
)
