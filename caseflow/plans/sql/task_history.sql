-- uses: grouped_tasks, display_labels
SELECT
    tramite_id,
    step_no,
    tarea_orden,
    l.nombre,
    strftime(fecha_inicia_tarea, '%Y-%m-%d %H:%M') AS inicio,
    strftime(fecha_finaliza_tarea, '%Y-%m-%d %H:%M') AS fin,
    round(horas_habiles, 2)::DECIMAL(18, 2) AS horas,
    round(dias_habiles, 2)::DECIMAL(18, 2) AS dias,
    mapped_group AS grupo,
    l.agrupacion,
    l.proceso,
    counted::INT AS contada,
    l.estado_tarea
FROM grouped_tasks
JOIN display_labels AS l USING (fila)
