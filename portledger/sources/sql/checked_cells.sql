-- One row per cell of the untyped export, with its number and, if it is bad, the reason.
WITH cells AS (
    SELECT
        row_id,
        column_name,
        CASE WHEN cell_text NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN cell_text END AS cell_text,
        column_name IN ('anio_raw', 'mes') AS is_whole,
        column_name IN ('fob_usd', 'fob_mxn', 'tasa_cambio', 'cantidad_litros', 'peso_kg') AS is_amount,
        CASE WHEN regexp_full_match(cell_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN trim(cell_text) END AS number
    FROM customs_text_rows
    UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT
    *,
    CASE
        WHEN cell_text IS NULL OR NOT (is_whole OR is_amount) THEN NULL
        WHEN number IS NULL THEN 'not_a_number'
        WHEN is_whole AND number::DOUBLE <> floor(number::DOUBLE) THEN 'not_whole'
        WHEN is_whole AND try_cast(number::DOUBLE AS INTEGER) IS NULL THEN 'out_of_range'
        WHEN is_amount AND try_cast(number AS DECIMAL(18, 6)) IS NULL THEN 'out_of_range'
    END AS reason
FROM cells
