-- uses: staged_logs, parse_mixed_timestamps
-- The working time of every interval that some job measures, summed day by day.
WITH spans AS (
    SELECT fecha_inicia_tarea AS span_start, fecha_finaliza_tarea AS span_end FROM staged_logs
    UNION SELECT fecha_inicia_tarea, least(fecha_finaliza_tarea, TIMESTAMP '2026-07-01 12:00:00') FROM staged_logs
    UNION SELECT fecha_inicia_tarea, fecha_finaliza_tarea FROM parse_mixed_timestamps
    UNION SELECT lag(finalizatarea) OVER (PARTITION BY codtramite ORDER BY orden, codtarea, fila), iniciatarea
    FROM permit_tasks
),
span_days AS (
    SELECT
        *,
        unnest(generate_series(span_start::DATE, greatest(span_start, span_end)::DATE, INTERVAL 1 DAY)) AS midnight
    FROM spans
    WHERE span_start IS NOT NULL AND span_end IS NOT NULL
),
summed AS (
    SELECT
        span_start,
        span_end,
        sum(CASE
            WHEN isodow(midnight) > 5 OR midnight::DATE IN (SELECT d_dia::DATE FROM nonworking_days) THEN 0
            ELSE greatest(0, epoch(
                least(date_trunc('second', span_end), midnight + INTERVAL '17:30:00')
                - greatest(date_trunc('second', span_start), midnight + INTERVAL '07:30:00')
            ))
        END)::BIGINT AS working_seconds
    FROM span_days
    GROUP BY ALL
)
SELECT
    *,
    ((working_seconds * 50 + 9) // 18 * 0.0001)::DECIMAL(18, 4) AS span_hours,
    round(span_hours * 0.1, 4)::DECIMAL(18, 4) AS span_days
FROM summed
