SELECT
    row_id,
    row_number() OVER by_value AS position,
    (row_number() OVER by_value + 49) // 50 AS page,
    * EXCLUDE (row_id)
FROM ${report/facts}
WHERE anio = 2024
    AND categoria = 'Fermentadas (22.06)'
    AND pais_origen = 'VALDORIA'
    AND importador = 'IMPORTADORA ZELMORAL SA DE CV'
WINDOW by_value AS (ORDER BY fob_usd DESC NULLS LAST, row_id)
