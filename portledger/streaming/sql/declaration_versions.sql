SELECT
    nro_doc,
    export_no,
    (SELECT count(DISTINCT export_no) FROM customs_updates AS u WHERE u.nro_doc = n.nro_doc)::INTEGER
        AS n_versions,
    count(*) AS n_lines,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd
FROM ${plans/newest_updates} AS n
GROUP BY nro_doc, export_no
