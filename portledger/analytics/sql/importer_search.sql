SELECT
    importador,
    estado,
    ciudad,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(nro_doc) AS ops,
    count(DISTINCT pais_origen) AS n_paises
FROM customs_lines
WHERE contains(upper(importador), upper('compañía')) AND estado IS NOT NULL AND ciudad IS NOT NULL
GROUP BY importador, estado, ciudad
