WITH layers (layer, top_rows) AS (
    VALUES ('monthly', NULL), ('annual', NULL), ('annual_pivot', NULL), ('country_total', 20),
        ('country_cat', 30), ('importer', 20), ('product', 20), ('aduana', 10), ('estado', 10)
), grouped AS (
    SELECT
        layer,
        CASE layer
            WHEN 'monthly' THEN [anio::VARCHAR, mes::VARCHAR, categoria]
            WHEN 'annual' THEN [anio::VARCHAR, categoria]
            WHEN 'annual_pivot' THEN [anio::VARCHAR]
            WHEN 'country_total' THEN [pais_origen]
            WHEN 'country_cat' THEN [pais_origen, categoria]
            WHEN 'importer' THEN [importador, estado, ciudad]
            WHEN 'product' THEN [producto, categoria]
            WHEN 'aduana' THEN [aduana]
            WHEN 'estado' THEN [estado]
        END AS keys,
        count(*) AS n,
        coalesce(sum(fob_usd), 0) AS amount
    FROM ${report/named_lines}, layers
    GROUP BY ALL
), placed AS (
    SELECT
        *,
        list_count(keys) < len(keys) AS null_key,
        row_number() OVER (PARTITION BY layer, null_key ORDER BY amount DESC, keys) AS place
    FROM grouped
), classed AS (
    SELECT *, CASE WHEN null_key THEN 'null_key' WHEN place > top_rows THEN 'cut' ELSE 'shown' END AS fate
    FROM layers LEFT JOIN placed USING (layer)
)
SELECT
    layer,
    coalesce(sum(n) FILTER (fate = 'shown'), 0)::BIGINT AS n_shown,
    coalesce(sum(n) FILTER (fate = 'null_key'), 0)::BIGINT AS n_null_key,
    coalesce(sum(n) FILTER (fate = 'cut'), 0)::BIGINT AS n_cut,
    coalesce(sum(amount) FILTER (fate = 'shown'), 0)::DOUBLE AS fob_shown,
    coalesce(sum(amount) FILTER (fate = 'null_key'), 0)::DOUBLE AS fob_null_key,
    coalesce(sum(amount) FILTER (fate = 'cut'), 0)::DOUBLE AS fob_cut
FROM classed
GROUP BY layer
