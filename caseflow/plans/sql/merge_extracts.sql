-- uses: extract_tasks
SELECT
    tramite_id,
    tarea_orden,
    tarea_norm,
    estadotarea,
    estadosgc,
    iniciatarea,
    finalizatarea,
    fechadecide,
    first(extract_id) OVER (task ORDER BY turn) AS first_extract_id,
    extract_id AS last_extract_id,
    NOT is_newest AS is_removed
FROM extract_tasks
WHERE stands_for_key AND tramite_id IS NOT NULL AND tarea_orden IS NOT NULL
WINDOW task AS (PARTITION BY tramite_id, tarea_orden, tarea_norm)
QUALIFY turn = max(turn) OVER task
