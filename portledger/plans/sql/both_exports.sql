-- The lines of both exports, each with its sixteen fields gathered in `line`.
SELECT
    origin,
    row_id,
    received_at,
    struct_pack(
        anio_raw, mes, partida, producto_raw, nro_doc, importador, estado, ciudad, aduana,
        pais_origen, proveedor, fob_usd, fob_mxn, tasa_cambio, cantidad_litros, peso_kg
    ) AS line
FROM (
    SELECT 'primary' AS origin, * FROM customs_lines
    UNION ALL BY NAME
    SELECT 'secondary' AS origin, * FROM customs_secondary
)
