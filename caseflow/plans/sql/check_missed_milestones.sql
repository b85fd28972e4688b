-- uses: grouped_tasks
SELECT
    tramite_id,
    orden_inicio_conteo,
    coalesce(
        min(tarea_orden) FILTER (tarea_norm = 'auto de inicio'),
        min(tarea_orden) FILTER (tarea_norm = 'actuacion juridica')
    ) AS lenient_anchor
FROM grouped_tasks
GROUP BY tramite_id, orden_inicio_conteo
HAVING lenient_anchor IS DISTINCT FROM orden_inicio_conteo
