-- uses: stage_tasks, stage_calendar, timed_tasks, task_mart, case_mart
SELECT relation_name, layer, n_rows, n_cases, total_hours::DECIMAL(18, 4) AS total_hours
FROM (
    SELECT 'stage_tasks', 'silver', count(*), count(DISTINCT tramite_id), NULL FROM stage_tasks
    UNION ALL SELECT 'stage_calendar', 'silver', count(*), NULL, NULL FROM stage_calendar
    UNION ALL SELECT 'timed_tasks', 'silver', count(*), count(DISTINCT tramite_id), sum(horas_habiles) FROM timed_tasks
    UNION ALL SELECT 'task_mart', 'gold', count(*), count(DISTINCT tramite_id), sum(horas_habiles) FROM task_mart
    UNION ALL SELECT 'case_mart', 'gold', count(*), count(DISTINCT tramite_id), sum(horas_habiles_todas) FROM case_mart
) AS measured (relation_name, layer, n_rows, n_cases, total_hours)
