WITH accepted AS (
    SELECT
        row_id,
        map(list(column_name), list(cell_text)) AS texts,
        map(list(column_name), list(number)) AS numbers
    FROM ${sources/checked_cells}
    GROUP BY row_id
    HAVING count(reason) = 0
)
SELECT
    row_id,
    numbers['anio_raw']::DOUBLE::INTEGER AS anio_raw,
    numbers['mes']::DOUBLE::INTEGER AS mes,
    CASE
        WHEN numbers['partida']::DOUBLE % 1 = 0 AND abs(numbers['partida']::DOUBLE) < 1e18
            THEN numbers['partida']::DECIMAL(18, 0)::VARCHAR
        ELSE texts['partida']
    END AS partida,
    texts['producto_raw'] AS producto_raw,
    texts['nro_doc'] AS nro_doc,
    texts['importador'] AS importador,
    texts['estado'] AS estado,
    texts['ciudad'] AS ciudad,
    texts['aduana'] AS aduana,
    texts['pais_origen'] AS pais_origen,
    texts['proveedor'] AS proveedor,
    numbers['fob_usd']::DECIMAL(18, 6) AS fob_usd,
    numbers['fob_mxn']::DECIMAL(18, 6) AS fob_mxn,
    numbers['tasa_cambio']::DECIMAL(18, 6) AS tasa_cambio,
    numbers['cantidad_litros']::DECIMAL(18, 6) AS cantidad_litros,
    numbers['peso_kg']::DECIMAL(18, 6) AS peso_kg
FROM accepted
