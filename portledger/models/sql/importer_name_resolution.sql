WITH RECURSIVE names AS MATERIALIZED (
    SELECT *, regexp_replace(strip_accents(upper(importador)), '[^\pL\p{Nd}]', '', 'g') AS name_key
    FROM ${analytics/importer_totals}
), links AS MATERIALIZED (
    SELECT a.importador AS one, b.importador AS other
    FROM names AS a JOIN names AS b ON abs(length(a.name_key) - length(b.name_key)) <= 1
    WHERE (a.name_key = b.name_key AND a.name_key <> '')
        OR (least(length(a.name_key), length(b.name_key)) >= 10
            AND levenshtein(a.name_key, b.name_key) = 1)
), reached AS (
    SELECT importador AS origin, importador FROM names
    UNION
    SELECT origin, other FROM reached JOIN links ON importador = one
)
SELECT
    origin AS importador,
    first(n.importador ORDER BY n_lines DESC, n.importador) AS company,
    count(*) AS n_spellings,
    sum(amount)::DOUBLE AS company_fob_usd
FROM reached JOIN names AS n USING (importador)
GROUP BY origin
