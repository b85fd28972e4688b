WITH listed AS (SELECT DISTINCT d_dia::DATE AS day_off FROM nonworking_days),
span AS (SELECT unnest(generate_series(min(day_off), max(day_off), INTERVAL 1 DAY))::DATE AS covered FROM listed),
tasks AS (
    SELECT
        year(iniciatarea) AS start_year,
        iniciatarea::DATE NOT IN (FROM span) OR finalizatarea::DATE NOT IN (FROM span) AS is_outside
    FROM permit_tasks
    WHERE iniciatarea IS NOT NULL
)
SELECT
    anio::INT AS anio,
    (SELECT count(*) FROM listed WHERE year(day_off) = anio AND isodow(day_off) <= 5) AS n_holidays,
    (SELECT count(*) FROM listed WHERE year(day_off) = anio AND isodow(day_off) > 5) AS n_weekend_days,
    (SELECT count(*) FROM span WHERE year(covered) = anio AND isodow(covered) > 5 AND covered NOT IN (FROM listed))
        AS n_missing_weekend_days,
    (SELECT count(*) FROM tasks WHERE start_year = anio) AS n_tasks,
    (SELECT count(*) FROM tasks WHERE start_year = anio AND is_outside) AS n_outside
FROM (SELECT year(day_off) AS anio FROM listed UNION SELECT start_year FROM tasks)
