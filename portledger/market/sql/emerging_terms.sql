WITH years AS (
    SELECT count(*) FILTER (anio = 2022) AS all_2022, count(*) FILTER (anio = 2025) AS all_2025
    FROM ${report/dated_lines}
), counts AS (
    SELECT
        term,
        count(DISTINCT row_id) FILTER (anio = 2022) AS n_2022,
        count(DISTINCT row_id) FILTER (anio = 2025) AS n_2025
    FROM (
        SELECT *, unnest(regexp_extract_all(upper(nfc_normalize(producto_raw)), '\pL{4,}')) AS term
        FROM ${report/dated_lines}
    )
    GROUP BY term
)
SELECT
    (row_number() OVER (ORDER BY (n_2025 + 1) / (n_2022 + 1) DESC, term))::INTEGER AS position,
    counts.*,
    ((n_2025 + 1) / (all_2025 + 1)) / ((n_2022 + 1) / (all_2022 + 1)) AS growth
FROM counts, years
WHERE n_2025 > 0 AND 1000 * n_2025 >= all_2025
QUALIFY position <= 50
