WITH spread AS (
    SELECT
        received_at::DATE - unnest(range(7))::INTEGER AS window_start,
        fob_usd,
        mes BETWEEN 1 AND 12 AND 12 * (year(received_at) - anio) + month(received_at) - mes >= 2 AS late
    FROM ${report/dated_lines}
)
SELECT
    window_start,
    count(*) AS n_lines,
    coalesce(sum(fob_usd), 0)::DOUBLE AS fob_usd,
    count(*) FILTER (late) AS n_late,
    coalesce(sum(fob_usd) FILTER (late), 0)::DOUBLE AS fob_late
FROM spread
GROUP BY window_start
