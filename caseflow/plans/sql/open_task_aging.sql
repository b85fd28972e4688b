-- uses: grouped_tasks
SELECT
    grupo_sgc,
    CASE
        WHEN dias_habiles_hasta_hoy >= 60 THEN '60+'
        WHEN dias_habiles_hasta_hoy >= 15 THEN '15-60'
        WHEN dias_habiles_hasta_hoy >= 5 THEN '5-15'
        ELSE '0-5'
    END AS age_band,
    count(*) AS n_tasks,
    count(DISTINCT tramite_id) AS n_cases,
    sum(dias_habiles_hasta_hoy)::DECIMAL(18, 4) AS total_days,
    max(dias_habiles_hasta_hoy) AS max_days,
    first(fila ORDER BY fecha_inicia_tarea, fila) AS oldest_fila
FROM grouped_tasks
WHERE fecha_finaliza_tarea IS NULL AND fecha_inicia_tarea <= TIMESTAMP '2026-07-01 12:00:00'
GROUP BY ALL
