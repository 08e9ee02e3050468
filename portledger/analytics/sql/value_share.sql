SELECT
    dimension,
    member,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(nro_doc) AS ops,
    coalesce(100 * sum(fob_usd) / ${analytics/grand_total}, 0) AS share_pct
FROM ${report/dated_lines}
UNPIVOT (member FOR dimension IN (pais_origen, aduana, estado, categoria))
GROUP BY dimension, member
