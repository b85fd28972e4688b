-- uses: text_forms, unit_groups
-- The classification of every row of the task log, whose extract_id is null, and of the extracts.
WITH tasks AS (
    SELECT extract_id, fila, task.folded AS tarea_norm, person.folded AS employee, process.canonical AS process_name,
        unit.work_group AS unit_group
    FROM (
        SELECT NULL::BIGINT AS extract_id, fila, tarea, funcionario, procesotarea, estadosgc FROM permit_tasks
        UNION ALL SELECT extract_id, fila, tarea, funcionario, procesotarea, estadosgc FROM extract_rows
    )
    JOIN text_forms AS task ON task.raw IS NOT DISTINCT FROM tarea
    JOIN text_forms AS person ON person.raw IS NOT DISTINCT FROM funcionario
    JOIN text_forms AS process ON process.raw IS NOT DISTINCT FROM procesotarea
    JOIN unit_groups AS unit ON unit.raw IS NOT DISTINCT FROM estadosgc
),
matches AS (
    SELECT extract_id, fila, tarea_norm, rule_kind AS decided_by, rule_id AS strength, work_group AS grupo_sgc
    FROM tasks
    JOIN group_rules ON CASE rule_kind
        WHEN 'contains' THEN contains(tarea_norm, task_key)
        WHEN 'process' THEN task_key = tarea_norm AND process_key = process_name
        ELSE task_key = tarea_norm AND rule_kind IN ('override', 'fallback')
    END
    UNION ALL
    SELECT extract_id, fila, tarea_norm, 'signer', list_rank, work_group
    FROM signers
    JOIN text_forms ON raw = signer_name
    JOIN tasks ON tarea_norm = 'firmas' AND employee = folded AND employee <> ''
    UNION ALL
    SELECT extract_id, fila, tarea_norm, 'unit', 0, unit_group FROM tasks WHERE unit_group IS NOT NULL
    UNION ALL
    SELECT extract_id, fila, tarea_norm, 'none', 0, 'Sin grupo' FROM tasks
)
SELECT extract_id, fila, tarea_norm, grupo_sgc, decided_by
FROM matches
QUALIFY row_number() OVER (
    PARTITION BY extract_id, fila
    ORDER BY
        list_position(['override', 'signer', 'unit', 'fallback', 'contains', 'process', 'none'], decided_by),
        strength,
        grupo_sgc
) = 1
