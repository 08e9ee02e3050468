WITH terms AS (
    SELECT rule_id, upper(term) AS term, count(*) OVER (PARTITION BY rule_id) AS n_terms
    FROM (SELECT rule_id, unnest(terms) AS term FROM keyword_rules)
    WHERE term <> ''
), matches AS (
    SELECT row_id, rule_id
    FROM ${report/dated_lines} JOIN terms ON contains(prepared, term)
    GROUP BY row_id, rule_id, n_terms
    HAVING count(*) = n_terms
)
SELECT
    row_id,
    rule_id,
    CASE WHEN rule_id IS NULL THEN left(prepared, 50) ELSE etiqueta END AS producto
FROM ${report/dated_lines}
LEFT JOIN (SELECT row_id, min(rule_id) AS rule_id FROM matches GROUP BY row_id) USING (row_id)
LEFT JOIN keyword_rules USING (rule_id)
