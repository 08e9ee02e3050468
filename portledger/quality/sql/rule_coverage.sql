WITH keywords AS (
    SELECT *, unnest(any_of) AS keyword FROM ${report/product_rules}
), hits AS (
    SELECT DISTINCT
        row_id, rule_no, producto_raw, fob_usd, rule_no = min(rule_no) OVER (PARTITION BY row_id) AS won
    FROM ${report/dated_lines}
    JOIN keywords ON contains(prepared, keyword) AND contains(prepared, also)
), near_misses AS (
    SELECT row_id, min(rule_no) AS rule_no
    FROM (SELECT row_id, strip_accents(prepared) AS plain FROM ${report/dated_lines})
    JOIN keywords ON contains(plain, keyword) AND contains(plain, also)
    WHERE row_id NOT IN (SELECT row_id FROM hits)
    GROUP BY row_id
)
SELECT
    r.rule_no,
    label AS producto,
    count(*) FILTER (won) AS n_won,
    coalesce(sum(fob_usd) FILTER (won), 0)::DOUBLE AS fob_won,
    count(DISTINCT producto_raw) FILTER (won) AS n_descriptions,
    count(*) FILTER (NOT won) AS n_shadowed,
    (SELECT count(*) FROM near_misses AS m WHERE m.rule_no = r.rule_no) AS n_accent_missed
FROM ${report/product_rules} AS r LEFT JOIN hits USING (rule_no)
GROUP BY r.rule_no, label
