WITH counted AS (
    SELECT * FROM ${report/dated_lines} WHERE in_period AND pais_origen IS NOT NULL
), series AS (
    SELECT pais_origen, fecha, coalesce(sum(fob_usd), 0) AS amount
    FROM (SELECT * FROM (SELECT DISTINCT pais_origen FROM counted), ${analytics/period_months})
    LEFT JOIN counted USING (pais_origen, fecha)
    GROUP BY pais_origen, fecha
)
SELECT
    pais_origen,
    fecha,
    amount::DOUBLE AS fob_usd,
    CASE WHEN fecha >= '2022-12' THEN sum(amount) OVER (months ROWS 11 PRECEDING)::DOUBLE END
        AS trailing_usd,
    100 * (amount / nullif(lag(amount, 12) OVER months, 0) - 1) AS yoy_pct
FROM series
WINDOW months AS (PARTITION BY pais_origen ORDER BY fecha)
