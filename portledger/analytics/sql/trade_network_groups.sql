-- The lowest actor, an importer, spreads along the links until nothing changes.
WITH RECURSIVE arcs AS MATERIALIZED ${analytics/trade_arcs},
spread (actor, lowest) USING KEY (actor) AS (
    SELECT DISTINCT actor, actor FROM arcs
    UNION ALL
    SELECT partner, min(changed.lowest)
    FROM spread AS changed
    JOIN arcs USING (actor)
    JOIN recurring.spread AS known ON known.actor = partner
    WHERE changed.lowest < known.lowest
    GROUP BY partner
)
SELECT
    actor.role AS actor_role,
    actor.name AS actor_name,
    lowest.name AS group_name,
    count(*) FILTER (actor.role = 'importador') OVER network AS n_importadores,
    count(*) FILTER (actor.role = 'proveedor') OVER network AS n_proveedores,
    (sum(amount) FILTER (actor.role = 'importador') OVER network)::DOUBLE AS group_fob_usd
FROM spread JOIN (SELECT actor, sum(amount) AS amount FROM arcs GROUP BY actor) USING (actor)
WINDOW network AS (PARTITION BY lowest)
