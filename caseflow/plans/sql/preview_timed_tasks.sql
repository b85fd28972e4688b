-- uses: timed_tasks
SELECT
    row_number() OVER (ORDER BY tramite_id, tarea_orden, tarea_id NULLS LAST, fila)::INT AS rank_no,
    tramite_id,
    tarea_orden,
    tarea_nombre,
    fecha_inicia_tarea,
    fecha_finaliza_tarea,
    horas_habiles,
    dias_habiles
FROM timed_tasks
WHERE horas_habiles > 0
QUALIFY rank_no <= 5
