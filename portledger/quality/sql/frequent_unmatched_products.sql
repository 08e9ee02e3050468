SELECT producto, count(*) AS n_lines
FROM ${report/named_lines}
WHERE rule_no IS NULL
GROUP BY producto
QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
