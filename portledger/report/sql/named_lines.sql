-- The dated lines with their product type, product name and the rule that gave it.
SELECT
    l.*,
    CASE partida
        WHEN '22060091' THEN 'Bebidas Fermentadas - Otras'
        WHEN '22060002' THEN 'Bebidas Fermentadas - Mezclas'
        WHEN '22060001' THEN 'Bebidas Refrescantes Base Limón'
        WHEN '22089003' THEN 'Tequila'
        WHEN '22089001' THEN 'Alcohol Etílico'
        WHEN '22089005' THEN 'Mezcal'
        WHEN '22089007' THEN 'Raicilla'
        WHEN '22089099' THEN 'Destilados - Los Demás'
        ELSE 'Otros'
    END AS tipo_producto,
    coalesce(label, left(prepared, 50)) AS producto,
    rule_no
FROM ${report/dated_lines} AS l
LEFT JOIN (SELECT *, unnest(any_of) AS keyword FROM ${report/product_rules})
    ON contains(prepared, keyword) AND contains(prepared, also)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY rule_no) = 1
