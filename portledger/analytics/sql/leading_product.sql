SELECT dimension, member, producto, amount::DOUBLE AS fob_usd
FROM (
    SELECT dimension, member, producto, coalesce(sum(fob_usd), 0) AS amount
    FROM ${report/named_lines} UNPIVOT (member FOR dimension IN (pais_origen, importador))
    GROUP BY dimension, member, producto
)
QUALIFY row_number() OVER (PARTITION BY dimension, member ORDER BY amount DESC, producto) = 1
