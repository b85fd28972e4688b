-- uses: grouped_tasks, working_spans
SELECT
    a.grupo_sgc AS from_group,
    b.grupo_sgc AS to_group,
    count(*) AS n_steps,
    count(DISTINCT a.tramite_id) AS n_cases,
    coalesce(sum(span_hours), 0)::DECIMAL(18, 4) AS wait_hours
FROM grouped_tasks AS a
JOIN grouped_tasks AS b ON b.tramite_id = a.tramite_id AND b.step_no = a.step_no + 1
LEFT JOIN working_spans ON span_start = a.fecha_finaliza_tarea AND span_end = b.fecha_inicia_tarea
GROUP BY ALL
