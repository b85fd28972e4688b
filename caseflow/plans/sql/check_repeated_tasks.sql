-- uses: task_mart
SELECT
    tramite_id,
    count(*) AS n_repeats,
    coalesce(sum(horas_habiles) FILTER (contar_dias_habiles = 'SI'), 0)::DECIMAL(18, 4) AS repeated_hours
FROM (SELECT * EXCLUDE (fila) FROM task_mart EXCEPT ALL SELECT DISTINCT * EXCLUDE (fila) FROM task_mart)
GROUP BY tramite_id
