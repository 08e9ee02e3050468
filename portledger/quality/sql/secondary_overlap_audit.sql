WITH copies AS (
    SELECT line, count(*) FILTER (origin = 'primary') AS p, count(*) FILTER (origin = 'secondary') AS s
    FROM ${plans/both_exports}
    GROUP BY line
)
SELECT
    line.partida AS partida,
    sum(least(p, s))::BIGINT AS n_shared,
    sum(greatest(p - s, 0))::BIGINT AS n_primary_only,
    sum(greatest(s - p, 0))::BIGINT AS n_secondary_only,
    coalesce(sum(least(p, s) * line.fob_usd), 0)::DOUBLE AS fob_shared,
    coalesce(sum(greatest(s - p, 0) * line.fob_usd), 0)::DOUBLE AS fob_secondary_only
FROM copies
GROUP BY ALL
