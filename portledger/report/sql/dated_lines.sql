-- The primary export with its year, month key, category, price and prepared description.
SELECT
    *,
    CASE WHEN anio_raw < 100 THEN anio_raw + 2000 ELSE anio_raw END AS anio,
    anio || '-' || printf('%02d', mes) AS fecha,
    coalesce(mes BETWEEN 1 AND 12 AND anio::BIGINT * 100 + mes BETWEEN 202201 AND 202604, false)
        AS in_period,
    CASE
        WHEN partida LIKE '2206%' THEN 'Fermentadas (22.06)'
        WHEN partida LIKE '2208%' THEN 'Destilados (22.08)'
        ELSE 'Otros'
    END AS categoria,
    CASE WHEN fob_usd > 0 AND cantidad_litros > 0 THEN fob_usd::DOUBLE / cantidad_litros::DOUBLE END
        AS price,
    regexp_replace(
        upper(coalesce(producto_raw, 'NAN')),
        '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g'
    ) AS prepared
FROM customs_lines
