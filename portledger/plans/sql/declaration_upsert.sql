SELECT 'update' AS origin, * FROM ${plans/newest_updates}
UNION ALL BY NAME
SELECT 'primary' AS origin, * EXCLUDE (received_at)
FROM customs_lines ANTI JOIN customs_updates USING (nro_doc)
