SELECT
    (row_number() OVER largest_first)::INTEGER AS position,
    importador,
    amount::DOUBLE AS fob_usd,
    coalesce(100 * sum(amount) OVER largest_first / ${analytics/grand_total}, 0) AS cum_share_pct
FROM ${analytics/importer_totals}
WINDOW largest_first AS (ORDER BY amount DESC, importador)
QUALIFY position <= 3
