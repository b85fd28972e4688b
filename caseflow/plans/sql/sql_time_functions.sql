-- uses: parse_mixed_timestamps, working_spans
WITH tasks AS (
    SELECT
        fila,
        fecha_inicia_tarea AS inicio,
        fecha_finaliza_tarea AS fin,
        if(fin > inicio, greatest(0, epoch(
            least(date_trunc('second', fin), inicio::DATE + TIME '17:30:00')
            - greatest(date_trunc('second', inicio), inicio::DATE + TIME '07:30:00')
        )), 0)::BIGINT AS first_day_seconds
    FROM parse_mixed_timestamps
)
SELECT
    fila,
    inicio,
    fin,
    coalesce(len([d FOR d IN generate_series(inicio::DATE, fin::DATE, INTERVAL 1 DAY) IF isodow(d) <= 5]), 0)::INT
        AS n_weekdays,
    ((first_day_seconds * 50 + 9) // 18 * 0.0001)::DECIMAL(18, 4) AS first_day_hours,
    span_hours AS horas_habiles
FROM tasks
LEFT JOIN working_spans ON span_start = inicio AND span_end = fin
