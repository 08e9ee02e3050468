WITH exports AS ${plans/both_exports}
SELECT s.row_id, count(p.row_id) AS n_matches, min(p.row_id) AS primary_row_id
FROM (SELECT * FROM exports WHERE origin = 'secondary') AS s
LEFT JOIN (SELECT * FROM exports WHERE origin = 'primary') AS p
    ON s.line IS NOT DISTINCT FROM p.line
    AND p.received_at BETWEEN s.received_at - INTERVAL 168 HOUR AND s.received_at + INTERVAL 168 HOUR
GROUP BY s.row_id
