-- uses: grouped_tasks, text_forms
SELECT
    folded AS clase,
    tarea_norm,
    row_number() OVER (PARTITION BY folded ORDER BY sum(horas_habiles) DESC, tarea_norm)::INT AS rank_no,
    count(*) AS n_tasks,
    sum(horas_habiles)::DECIMAL(18, 4) AS total_hours,
    list(horas_habiles ORDER BY horas_habiles)[(count(*) + 1) // 2] AS p50_hours,
    list(horas_habiles ORDER BY horas_habiles)[(count(*) * 9 + 9) // 10] AS p90_hours,
    sum(horas_habiles) / nullif(sum(sum(horas_habiles)) OVER (PARTITION BY folded), 0) AS share
FROM grouped_tasks
JOIN text_forms ON raw IS NOT DISTINCT FROM clasificacion_permiso
WHERE counted AND horas_habiles IS NOT NULL
GROUP BY folded, tarea_norm
QUALIFY rank_no <= 10
