WITH task_days AS (
    SELECT
        fila,
        iniciatarea::DATE AS first_day,
        finalizatarea::DATE AS final_day,
        unnest(generate_series(first_day, final_day, INTERVAL 1 DAY))::DATE AS spanned
    FROM permit_tasks
)
SELECT
    fila,
    count(spanned)::INT AS n_weekdays,
    (count(*) FILTER (
        spanned NOT IN (first_day, final_day) AND spanned IN (SELECT d_dia::DATE FROM nonworking_days)
    ))::INT AS n_holidays
FROM permit_tasks
LEFT JOIN (FROM task_days WHERE isodow(spanned) <= 5) USING (fila)
GROUP BY fila
