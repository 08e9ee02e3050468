-- The value of all lines, or null if it is 0.
SELECT nullif(sum(fob_usd), 0) FROM customs_lines
