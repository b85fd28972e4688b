SELECT
    fila,
    row_number() OVER (ORDER BY codtramite, orden, codtarea NULLS LAST, iniciatarea NULLS LAST, fila) AS tarea_rn
FROM permit_tasks
