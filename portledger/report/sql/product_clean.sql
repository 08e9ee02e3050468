SELECT row_id, producto, rule_no
FROM ${report/named_lines}
