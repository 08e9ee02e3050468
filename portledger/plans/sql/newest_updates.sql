-- The lines of each re-sent declaration's highest export.
SELECT * EXCLUDE (received_at)
FROM (SELECT DISTINCT * FROM customs_updates WHERE nro_doc IS NOT NULL)
QUALIFY export_no = max(export_no) OVER (PARTITION BY nro_doc)
