WITH RECURSIVE arcs AS MATERIALIZED (
    SELECT actor, partner, amount / sum(amount) OVER (PARTITION BY actor) AS share
    FROM ${analytics/trade_arcs}
    WHERE amount > 0
), scores AS (
    SELECT 0 AS step, actor, 1 / count(*) OVER () AS uniform, 1 / count(*) OVER () AS score
    FROM (SELECT DISTINCT actor FROM arcs)
    UNION ALL
    SELECT step + 1, partner, uniform, 0.15 * uniform + 0.85 * sum(score * share)
    FROM scores JOIN arcs USING (actor)
    WHERE step < 20
    GROUP BY step, partner, uniform
)
SELECT actor.role AS actor_role, actor.name AS actor_name, score
FROM scores
WHERE step = 20
