-- uses: working_spans
SELECT fila, working_seconds, span_hours AS horas_habiles, span_days AS dias_habiles
FROM permit_tasks
LEFT JOIN working_spans ON span_start = iniciatarea AND span_end = finalizatarea
