-- uses: load_text_extracts, ordered_extracts, rule_outcomes
-- The rows of the ordered extracts with their task key and their own work group.
SELECT
    *,
    codtramite AS tramite_id,
    orden AS tarea_orden,
    next_cutoff_at IS NULL AS is_newest,
    fila = min(fila) OVER (PARTITION BY extract_id, codtramite, orden, tarea_norm) AS stands_for_key
FROM load_text_extracts
JOIN ordered_extracts USING (extract_id)
JOIN rule_outcomes USING (extract_id, fila)
