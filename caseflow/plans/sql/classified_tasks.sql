-- uses: rule_outcomes
-- The task log with each row's own work group, and the one mapped to its key.
SELECT
    t.*,
    tarea_norm,
    grupo_sgc,
    decided_by,
    first(grupo_sgc) OVER (PARTITION BY codtramite, orden, tarea_norm ORDER BY fila) AS mapped_group
FROM permit_tasks AS t
JOIN (FROM rule_outcomes WHERE extract_id IS NULL) USING (fila)
