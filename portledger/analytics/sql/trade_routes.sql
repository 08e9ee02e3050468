SELECT
    pais_origen,
    aduana,
    estado,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(nro_doc) AS ops,
    count(DISTINCT importador) AS n_importadores,
    coalesce(100 * sum(fob_usd) / nullif(sum(sum(fob_usd)) OVER (PARTITION BY pais_origen), 0), 0)
        AS pct_of_country,
    coalesce(100 * sum(fob_usd) / nullif(sum(sum(fob_usd)) OVER (PARTITION BY aduana), 0), 0)
        AS pct_of_port
FROM customs_lines
WHERE pais_origen IS NOT NULL AND aduana IS NOT NULL AND estado IS NOT NULL
GROUP BY pais_origen, aduana, estado
