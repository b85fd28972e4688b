-- uses: timed_tasks
SELECT
    count(*) AS filas,
    count(horas_habiles) AS con_horas,
    ((sum(horas_habiles * 10000)::HUGEINT // count(horas_habiles) + 50) // 100 * 0.01)::DECIMAL(18, 2)
        AS avg_horas_habiles
FROM timed_tasks
