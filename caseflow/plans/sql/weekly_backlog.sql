-- uses: classified_tasks
SELECT moment::DATE AS monday, grupo_sgc, count(*) AS n_open, min(iniciatarea) AS oldest_start
FROM generate_series(TIMESTAMP '2018-01-01 06:00:00', TIMESTAMP '2026-06-29 06:00:00', INTERVAL 7 DAY) AS m (moment)
JOIN classified_tasks ON iniciatarea <= moment AND coalesce(finalizatarea, 'infinity') > moment
GROUP BY ALL
