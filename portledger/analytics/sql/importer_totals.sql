-- The value of each named importer.
SELECT importador, coalesce(sum(fob_usd), 0) AS amount, count(*) AS n_lines
FROM customs_lines
WHERE importador IS NOT NULL
GROUP BY importador
