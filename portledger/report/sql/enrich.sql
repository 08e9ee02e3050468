SELECT
    row_id, anio_raw, mes, partida, producto_raw, nro_doc, importador, estado, ciudad, aduana,
    pais_origen, proveedor, fob_usd, fob_mxn, tasa_cambio, cantidad_litros, peso_kg,
    anio, fecha, categoria, tipo_producto, producto
FROM ${report/named_lines}
