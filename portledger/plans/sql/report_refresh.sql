WITH written AS (
    SELECT 'meta' AS layer, total_fob_usd AS fob_usd, total_ops AS ops FROM ${report/meta}
    UNION ALL SELECT 'monthly', fob_usd, ops FROM ${report/monthly}
    UNION ALL SELECT 'annual', fob_usd, ops FROM ${report/annual}
    UNION ALL SELECT 'annual_pivot', fob_usd, NULL FROM ${report/annual_pivot}
    UNION ALL SELECT 'country_total', fob_usd, ops FROM ${report/country_total}
    UNION ALL SELECT 'country_cat', fob_usd, ops FROM ${report/country_cat}
    UNION ALL SELECT 'importer', fob_usd, ops FROM ${report/importer}
    UNION ALL SELECT 'product', fob_usd, ops FROM ${report/product}
    UNION ALL SELECT 'aduana', fob_usd, ops FROM ${report/aduana}
    UNION ALL SELECT 'estado', fob_usd, ops FROM ${report/estado}
    UNION ALL SELECT 'facts', fob_usd, (nro_doc IS NOT NULL)::BIGINT FROM customs_lines
), layers AS (
    SELECT unnest([
        'meta', 'monthly', 'annual', 'annual_pivot', 'country_total', 'country_cat', 'importer',
        'product', 'aduana', 'estado', 'facts'
    ]) AS layer
)
SELECT
    layers.layer,
    count(written.layer) AS n_rows,
    coalesce(fsum(fob_usd), 0) AS fob_usd,
    CASE WHEN layers.layer <> 'annual_pivot' THEN coalesce(sum(ops), 0)::BIGINT END AS ops
FROM layers LEFT JOIN written ON layers.layer = written.layer
GROUP BY layers.layer
