WITH shares AS (
    SELECT
        *,
        coalesce(max(peso_kg) OVER declaration, 0) / count(*) OVER declaration AS share_kg,
        min(row_id) OVER declaration AS declaration_id
    FROM ${report/dated_lines}
    WINDOW declaration AS (PARTITION BY nro_doc, CASE WHEN nro_doc IS NULL THEN row_id END)
)
SELECT
    anio,
    mes,
    categoria,
    count(DISTINCT declaration_id) AS n_declarations,
    sum(share_kg) AS allocated_kg,
    coalesce(sum(peso_kg), 0)::DOUBLE AS summed_kg
FROM shares
WHERE anio IS NOT NULL AND mes IS NOT NULL
GROUP BY anio, mes, categoria
