-- uses: task_mart
WITH passes AS (
    SELECT *, tarea_orden > min(tarea_orden) OVER (PARTITION BY tramite_id, tarea_id) AS redone
    FROM task_mart
    WHERE tarea_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tramite_id, tarea_id, tarea_orden ORDER BY fila) = 1
)
SELECT
    tarea_id,
    count(DISTINCT tramite_id) AS n_cases,
    count(DISTINCT tramite_id) FILTER (redone) AS n_cases_redone,
    count(*) FILTER (redone) AS n_redone,
    coalesce(sum(horas_habiles) FILTER (NOT redone), 0)::DECIMAL(18, 4) AS first_hours,
    coalesce(sum(horas_habiles) FILTER (redone), 0)::DECIMAL(18, 4) AS redone_hours,
    coalesce(sum(horas_habiles) FILTER (redone AND contar_dias_habiles = 'SI'), 0)::DECIMAL(18, 4)
        AS counted_redone_hours
FROM passes
GROUP BY tarea_id
