-- uses: extract_tasks
SELECT
    tramite_id,
    tarea_orden,
    tarea_norm,
    count(*) FILTER (is_newest) AS n_tasks,
    count(*) FILTER (turn = 1) AS n_lookup,
    n_tasks * (n_lookup - 1) AS extra_rows
FROM extract_tasks
GROUP BY tramite_id, tarea_orden, tarea_norm
HAVING n_tasks >= 1 AND n_lookup >= 2
