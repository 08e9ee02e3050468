WITH weighed AS (
    SELECT
        *,
        coalesce(sum(fob_usd) OVER (PARTITION BY importador, aduana), 0) AS by_port,
        coalesce(sum(fob_usd) OVER (PARTITION BY importador, proveedor), 0) AS by_supplier
    FROM ${report/dated_lines}
    WHERE importador IS NOT NULL
)
SELECT
    importador,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(nro_doc) AS ops,
    count(DISTINCT pais_origen) AS n_paises,
    count(DISTINCT proveedor) AS n_proveedores,
    any_value(aduana ORDER BY by_port DESC, aduana) AS main_aduana,
    any_value(proveedor ORDER BY by_supplier DESC, proveedor) AS main_proveedor,
    100 * max(by_supplier) FILTER (proveedor IS NOT NULL) / nullif(sum(fob_usd), 0)
        AS main_proveedor_pct,
    min(fecha) FILTER (in_period) AS first_fecha,
    max(fecha) FILTER (in_period) AS last_fecha,
    (count(DISTINCT fecha) FILTER (in_period))::INTEGER AS active_months
FROM weighed
GROUP BY importador
