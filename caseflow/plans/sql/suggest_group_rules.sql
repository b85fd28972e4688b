-- uses: classified_tasks
-- DuckDB counts edits in bytes, so every wider character is first made one byte.
WITH unclassified AS (
    SELECT tarea_norm, count(*) AS n_tasks, count(DISTINCT codtramite) AS n_cases,
        regexp_replace(tarea_norm, '[^\x00-\x7f]', chr(1), 'g') AS narrow
    FROM classified_tasks
    WHERE decided_by = 'none' AND tarea_norm <> ''
    GROUP BY tarea_norm
)
SELECT tarea_norm, n_tasks, n_cases, rule_id, work_group, levenshtein(narrow, task_key)::INT AS n_edits
FROM unclassified
LEFT JOIN group_rules ON rule_kind IN ('override', 'fallback') AND levenshtein(narrow, task_key) <= 3
QUALIFY row_number() OVER (PARTITION BY tarea_norm ORDER BY n_edits, rule_id) = 1
