-- The months of the reporting period.
SELECT strftime(first_day, '%Y-%m') AS fecha
FROM generate_series(DATE '2022-01-01', DATE '2026-04-01', INTERVAL 1 MONTH) AS months (first_day)
