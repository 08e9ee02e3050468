-- Frequent sets are grown one product at a time, each with the declarations that hold it.
WITH RECURSIVE declarations AS (
    SELECT count(DISTINCT nro_doc) AS n, greatest(3, n / 1000) AS needed FROM customs_lines
), products AS MATERIALIZED (
    SELECT producto, list(DISTINCT nro_doc) AS docs
    FROM ${report/named_lines}
    WHERE nro_doc IS NOT NULL AND producto NOT IN ('NAN', '')
    GROUP BY producto
    HAVING count(DISTINCT nro_doc) >= (SELECT needed FROM declarations)
), grown AS (
    SELECT [producto] AS productos, docs, len(docs) / n AS by_chance FROM products, declarations
    UNION ALL
    SELECT list_append(productos, producto), list_intersect(g.docs, p.docs), by_chance * len(p.docs) / n
    FROM grown AS g JOIN products AS p ON producto > productos[-1], declarations
    WHERE len(list_intersect(g.docs, p.docs)) >= needed
)
SELECT productos, len(docs) AS n_docs, len(docs) / n / by_chance AS lift
FROM grown, declarations
WHERE len(productos) > 1
