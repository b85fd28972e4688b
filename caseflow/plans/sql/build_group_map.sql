-- uses: classified_tasks
SELECT DISTINCT codtramite AS tramite_id, orden AS tarea_orden, tarea_norm, mapped_group AS grupo_sgc
FROM classified_tasks
