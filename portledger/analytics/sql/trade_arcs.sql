-- Each pair of importer and supplier in both directions, with its value.
SELECT unnest([buyer, seller]) AS actor, unnest([seller, buyer]) AS partner, amount
FROM (
    SELECT
        {'role': 'importador', 'name': importador} AS buyer,
        {'role': 'proveedor', 'name': proveedor} AS seller,
        coalesce(sum(fob_usd), 0) AS amount
    FROM customs_lines
    WHERE importador IS NOT NULL AND proveedor IS NOT NULL
    GROUP BY importador, proveedor
)
