SELECT
    importador,
    proveedor,
    row_id AS first_row_id,
    received_at::DATE AS first_seen,
    pais_origen,
    fob_usd,
    count(*) OVER pair AS n_lines
FROM customs_lines
WHERE importador IS NOT NULL AND proveedor IS NOT NULL
WINDOW pair AS (PARTITION BY importador, proveedor)
QUALIFY row_number() OVER (pair ORDER BY received_at, row_id) = 1
