WITH fields AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE SELECT * EXCLUDE (row_id, received_at) FROM customs_lines)
), cells AS (
    SELECT *
    FROM (
        SELECT row_id, fob_usd AS amount, COLUMNS(* EXCLUDE (row_id, received_at))::VARCHAR
        FROM customs_lines
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, amount))))
)
SELECT
    column_name,
    count(row_id) FILTER (cell IS NULL) AS n_null,
    coalesce(sum(amount) FILTER (cell IS NULL), 0)::DOUBLE AS fob_null,
    count(DISTINCT cell) AS n_distinct,
    CASE WHEN is_text THEN
        count(*) FILTER (regexp_matches(cell, '^$|^[\pZ\x09-\x0d\x85]|[\pZ\x09-\x0d\x85]$'))
    END AS n_untidy,
    CASE WHEN NOT is_text THEN count(*) FILTER (try_cast(cell AS DOUBLE) <= 0) END AS n_nonpositive
FROM fields LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_text
