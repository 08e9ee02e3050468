WITH companies AS (
    SELECT company AS importador, fob_usd
    FROM customs_lines LEFT JOIN ${models/importer_name_resolution} USING (importador)
)
SELECT * RENAME (importador AS company)
FROM (WITH customs_lines AS (SELECT * FROM companies) SELECT * FROM ${analytics/importer_ranking})
