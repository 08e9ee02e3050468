SELECT *, 100 * tax_usd / nullif(fob_usd, 0) AS burden_pct
FROM (
    SELECT
        mercado,
        coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
        coalesce(fsum(fob_usd * (
            (1 + coalesce(duty::DOUBLE, 0))
            * (1 + coalesce(excise::DOUBLE, 0))
            * (1 + coalesce(vat::DOUBLE, 0)) - 1
        )), 0) AS tax_usd
    FROM customs_lines JOIN tax_rates ON hs4 = left(partida, 4)
    GROUP BY mercado
)
