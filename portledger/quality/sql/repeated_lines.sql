SELECT
    min(row_id) AS first_row_id,
    count(*) AS n_copies,
    first(line.nro_doc) AS nro_doc,
    first(line.importador) AS importador,
    (count(*) - 1) * coalesce(first(line.fob_usd), 0)::DOUBLE AS surplus_usd
FROM ${plans/both_exports}
WHERE origin = 'primary'
GROUP BY line
HAVING count(*) > 1
