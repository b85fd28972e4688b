-- uses: place_labels
SELECT fila, label AS municipio_label
FROM permit_tasks AS t
JOIN place_labels AS p ON p.municipio IS NOT DISTINCT FROM t.municipio
