SELECT
    row_id, anio, mes, fecha, categoria, tipo_producto, producto, importador, estado, aduana,
    pais_origen, proveedor, fob_usd, fob_mxn, tasa_cambio, cantidad_litros, nro_doc
FROM ${report/named_lines}
