-- uses: text_forms
SELECT fila, trimmed, clean, folded, canonical
FROM permit_tasks
JOIN text_forms ON raw IS NOT DISTINCT FROM tarea
