WITH compared AS (
    SELECT row_id, price, median(price) OVER peers AS median_price, count(*) OVER peers AS n_peers
    FROM ${report/dated_lines}
    WHERE price IS NOT NULL AND partida IS NOT NULL AND pais_origen IS NOT NULL AND anio IS NOT NULL
    WINDOW peers AS (PARTITION BY partida, pais_origen, anio)
)
SELECT *, price / median_price AS ratio, if(ratio > 1, 'high', 'low') AS direction
FROM compared
WHERE n_peers >= 10 AND round(ratio, 6) NOT BETWEEN 0.2 AND 5
