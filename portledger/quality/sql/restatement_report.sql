WITH versions AS (
    SELECT
        nro_doc,
        export_no,
        count(*) AS n,
        coalesce(sum(fob_usd), 0)::DOUBLE AS amount,
        list_sort(list(struct_pack(
            anio_raw, mes, partida, producto_raw, importador, estado, ciudad, aduana, pais_origen,
            proveedor, fob_usd, fob_mxn, tasa_cambio, cantidad_litros, peso_kg
        ))) AS content
    FROM (SELECT * FROM ${plans/newest_updates} UNION ALL BY NAME SELECT * FROM customs_lines)
    GROUP BY nro_doc, export_no
)
SELECT
    a.nro_doc,
    a.export_no,
    CASE
        WHEN b.n IS NULL THEN 'new'
        WHEN a.content IS NOT DISTINCT FROM b.content THEN 'unchanged'
        ELSE 'changed'
    END AS status,
    coalesce(b.n, 0) AS lines_before,
    a.n AS lines_after,
    coalesce(b.amount, 0) AS fob_before,
    a.amount AS fob_after
FROM versions AS a LEFT JOIN versions AS b ON a.nro_doc = b.nro_doc AND b.export_no IS NULL
WHERE a.export_no IS NOT NULL
