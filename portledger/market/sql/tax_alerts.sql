WITH rates AS (
    SELECT
        mercado,
        hs4,
        duty + excise + vat IS NOT NULL AS complete,
        (1 + coalesce(duty, 0)) * (1 + coalesce(excise, 0)) * (1 + coalesce(vat, 0)) - 1 AS rate
    FROM tax_rates
), judged AS (
    SELECT
        *,
        CASE
            WHEN NOT complete THEN 'incomplete_rates'
            WHEN rate > 1.25 * avg(rate) FILTER (complete) OVER (PARTITION BY hs4) THEN 'high_rate'
        END AS alert
    FROM rates
)
SELECT mercado, hs4, alert, 100 * rate::DOUBLE AS rate_pct, coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd
FROM judged JOIN customs_lines ON hs4 = left(partida, 4)
WHERE alert IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT mercado, NULL, 'unrated_trade', NULL, sum(fob_usd)::DOUBLE
FROM (SELECT mercado, list(hs4) AS rated FROM rates GROUP BY mercado)
JOIN customs_lines ON NOT list_contains(rated, left(partida, 4))
GROUP BY mercado
HAVING sum(fob_usd) <> 0
