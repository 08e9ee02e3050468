SELECT row_id, column_name, cell_text, reason
FROM ${sources/checked_cells}
WHERE reason IS NOT NULL
