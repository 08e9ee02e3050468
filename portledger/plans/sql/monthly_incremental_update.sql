WITH upserted AS ${plans/declaration_upsert}
SELECT * EXCLUDE (fecha)
FROM (WITH customs_lines AS (SELECT * FROM upserted) SELECT * FROM ${report/monthly})
