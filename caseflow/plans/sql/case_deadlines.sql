-- uses: task_mart
-- The deadline is found by adding up working time day by day, for as many days as could be needed.
WITH cases AS (
    SELECT
        tramite_id,
        date_trunc('second', min(fecha_inicia_tarea) FILTER (tarea_orden = orden_inicio_conteo)) AS clock_start,
        max(fecha_decide)::DATE AS decided,
        TIMESTAMP '2026-07-01 12:00:00' AS as_of
    FROM task_mart
    GROUP BY tramite_id
),
days AS (
    SELECT
        *,
        unnest(generate_series(clock_start::DATE, greatest(as_of::DATE, clock_start::DATE + 400), INTERVAL 1 DAY))
            AS midnight
    FROM cases
),
shifts AS (
    SELECT
        *,
        greatest(midnight + INTERVAL '07:30:00', clock_start) AS opens,
        midnight + INTERVAL '17:30:00' AS closes
    FROM days
    WHERE isodow(midnight) <= 5 AND midnight::DATE NOT IN (SELECT d_dia::DATE FROM nonworking_days) AND opens < closes
),
summed AS (
    SELECT *, sum(epoch(closes - opens)::BIGINT) OVER (PARTITION BY tramite_id ORDER BY midnight) - 2160000 AS excess
    FROM shifts
),
deadlines AS (
    SELECT
        tramite_id,
        arg_min(closes - to_seconds(excess::BIGINT), midnight) FILTER (excess >= 0) AS due_at,
        2160000 - sum(greatest(epoch(least(closes, as_of) - opens), 0))::BIGINT AS remaining
    FROM summed
    GROUP BY tramite_id
)
SELECT
    tramite_id,
    clock_start,
    due_at,
    CASE
        WHEN clock_start IS NULL THEN 'not_started'
        WHEN decided IS NOT NULL THEN if(decided <= due_at::DATE, 'on_time', 'late')
        ELSE if(as_of > due_at, 'overdue', 'running')
    END AS status,
    CASE WHEN decided IS NULL THEN remaining END AS seconds_left
FROM cases
LEFT JOIN deadlines USING (tramite_id)
