-- uses: extract_tasks, ordered_extracts
WITH versions AS (
    SELECT * EXCLUDE (extract_id) FROM extract_tasks WHERE stands_for_key AND tramite_id + tarea_orden IS NOT NULL
),
compared AS (
    SELECT
        turn,
        tramite_id,
        tarea_orden,
        tarea_norm,
        CASE WHEN a.fila IS NULL THEN 'added' WHEN b.fila IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
        CASE WHEN change_kind = 'changed' THEN concat_ws(
            ',',
            if(a.estadotarea IS DISTINCT FROM b.estadotarea, 'estadotarea', NULL),
            if(a.estadosgc IS DISTINCT FROM b.estadosgc, 'estadosgc', NULL),
            if(a.iniciatarea IS DISTINCT FROM b.iniciatarea, 'iniciatarea', NULL),
            if(a.finalizatarea IS DISTINCT FROM b.finalizatarea, 'finalizatarea', NULL),
            if(a.fechadecide IS DISTINCT FROM b.fechadecide, 'fechadecide', NULL)
        ) END AS changed_columns
    FROM (SELECT * REPLACE (turn + 1 AS turn) FROM versions) AS a
    FULL JOIN versions AS b USING (turn, tramite_id, tarea_orden, tarea_norm)
)
SELECT extract_id, tramite_id, tarea_orden, tarea_norm, change_kind, changed_columns
FROM compared
JOIN ordered_extracts USING (turn)
WHERE turn > 1 AND changed_columns IS DISTINCT FROM ''
