SELECT origin, row_id, line.*
FROM ${plans/both_exports}
QUALIFY origin = 'primary'
    OR row_number() OVER (PARTITION BY line, origin ORDER BY row_id)
        > count(*) FILTER (origin = 'primary') OVER (PARTITION BY line)
