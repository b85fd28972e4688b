-- uses: classified_tasks
WITH task_days AS (
    SELECT
        fila,
        grupo_sgc,
        midnight,
        epoch(
            least(date_trunc('second', finalizatarea), midnight + INTERVAL '17:30:00')
            - greatest(date_trunc('second', iniciatarea), midnight + INTERVAL '07:30:00')
        )::BIGINT AS worked
    FROM (
        SELECT *, unnest(generate_series(iniciatarea::DATE, finalizatarea::DATE, INTERVAL 1 DAY)) AS midnight
        FROM classified_tasks
    )
    WHERE isodow(midnight) <= 5 AND midnight::DATE NOT IN (SELECT d_dia::DATE FROM nonworking_days)
)
SELECT
    date_trunc('month', midnight)::DATE AS month_start,
    grupo_sgc,
    count(DISTINCT fila) AS n_tasks,
    sum(worked)::BIGINT AS working_seconds
FROM task_days
WHERE worked > 0
GROUP BY ALL
