-- uses: task_mart, classified_tasks
-- The task mart with each row's own and mapped work group, and its step in the case.
SELECT
    t.*,
    tarea_norm,
    grupo_sgc,
    mapped_group,
    contar_dias_habiles = 'SI' AS counted,
    row_number() OVER (PARTITION BY tramite_id ORDER BY tarea_orden, tarea_id NULLS LAST, fila) AS step_no
FROM task_mart AS t
JOIN classified_tasks USING (fila)
