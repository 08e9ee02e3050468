-- The lines that name a brand, each with the longest such brand.
WITH places AS (
    SELECT row_id, brand_id, marca, brand, description, unnest(range(1, length(description) + 1)) AS place
    FROM (SELECT row_id, upper(producto_raw) AS description FROM customs_lines)
    JOIN (SELECT *, upper(marca) AS brand FROM competitor_brands WHERE marca <> '')
        ON contains(description, brand)
), best AS (
    SELECT row_id, first(brand_id ORDER BY length(marca) DESC, brand_id) AS brand_id
    FROM places
    WHERE substr(description, place, length(brand)) = brand
        AND NOT regexp_matches(
            substr(' ' || description, place, 1) || substr(description, place + length(brand), 1),
            '[\pL\p{Nd}]'
        )
    GROUP BY row_id
)
SELECT * FROM ${report/dated_lines} JOIN best USING (row_id)
