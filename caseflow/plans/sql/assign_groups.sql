-- uses: extract_tasks, text_forms, unit_groups
WITH strongest AS (
    SELECT rule_kind, task_key, arg_min(work_group, rule_id) AS work_group FROM group_rules GROUP BY ALL
),
anonymous AS (
    SELECT
        fila,
        tramite_id,
        tarea_orden,
        tarea_norm,
        coalesce(
            (SELECT work_group FROM strongest WHERE rule_kind = 'override' AND task_key = tarea_norm),
            (SELECT work_group FROM unit_groups WHERE raw = estadosgc),
            (SELECT work_group FROM strongest WHERE rule_kind = 'fallback' AND task_key = tarea_norm),
            (
                SELECT arg_min(work_group, rule_id)
                FROM group_rules
                WHERE rule_kind = 'contains' AND contains(tarea_norm, task_key)
            ),
            (
                SELECT arg_min(work_group, rule_id)
                FROM group_rules
                JOIN text_forms ON canonical = process_key
                WHERE rule_kind = 'process' AND task_key = tarea_norm AND raw IS NOT DISTINCT FROM procesotarea
            ),
            'Sin grupo'
        ) AS own_group
    FROM extract_tasks
    WHERE is_newest
)
SELECT t.fila, coalesce(m.grupo_sgc, own_group) AS grupo_sgc, m.grupo_sgc IS NOT NULL AS from_map
FROM anonymous AS t
LEFT JOIN (FROM extract_tasks WHERE turn = 1 AND stands_for_key AND trim(grupo_sgc) <> '') AS m
    ON m.tramite_id IS NOT DISTINCT FROM t.tramite_id
    AND m.tarea_orden IS NOT DISTINCT FROM t.tarea_orden
    AND m.tarea_norm = t.tarea_norm
