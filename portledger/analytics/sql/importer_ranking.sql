SELECT
    importador,
    rank() OVER largest_first AS ranking,
    amount::DOUBLE AS fob_usd,
    coalesce(100 * amount / ${analytics/grand_total}, 0) AS share_pct,
    coalesce(100 * sum(amount) OVER largest_first / ${analytics/grand_total}, 0) AS cum_share_pct
FROM ${analytics/importer_totals}
WINDOW largest_first AS (ORDER BY amount DESC)
