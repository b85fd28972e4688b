-- uses: extract_cells
SELECT fila, column_name, extract_id, raw_value
FROM extract_cells
WHERE column_name IN ('codtramite', 'orden') AND whole IS NULL
