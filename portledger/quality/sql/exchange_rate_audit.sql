WITH medians AS (
    SELECT anio, mes, median(tasa_cambio::DECIMAL(30, 7)) AS month_rate
    FROM ${report/dated_lines}
    WHERE tasa_cambio > 0
    GROUP BY anio, mes
), compared AS (
    SELECT *, fob_usd::DECIMAL(19, 6) * tasa_cambio AS expected
    FROM ${report/dated_lines} LEFT JOIN medians USING (anio, mes)
)
SELECT
    row_id,
    tasa_cambio,
    c.month_rate::DOUBLE AS month_rate,
    fob_mxn,
    expected::DOUBLE AS expected_mxn,
    coalesce(10 * abs(tasa_cambio - c.month_rate) > c.month_rate, false) AS rate_off,
    coalesce(100 * abs(fob_mxn - expected) > abs(expected), false) AS value_off
FROM compared AS c
WHERE rate_off OR value_off
