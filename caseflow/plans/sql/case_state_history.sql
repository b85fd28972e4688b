-- uses: task_marts, ordered_extracts
WITH states AS (
    SELECT
        extract_id,
        tramite_id,
        last(estado_tramite ORDER BY tarea_orden, tarea_id NULLS LAST, fila) AS estado_tramite,
        last(decision ORDER BY tarea_orden, tarea_id NULLS LAST, fila) AS decision,
        count(*) AS n_tareas,
        (sum(dias_habiles) FILTER (contar_dias_habiles = 'SI'))::DECIMAL(18, 4) AS dias_habiles_sgc
    FROM task_marts
    WHERE tramite_id IS NOT NULL AND tarea_orden IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT
        *,
        turn - row_number() OVER (
            PARTITION BY tramite_id, estado_tramite, decision, n_tareas, dias_habiles_sgc ORDER BY turn
        ) AS run
    FROM states
    JOIN ordered_extracts USING (extract_id)
)
SELECT
    tramite_id,
    row_number() OVER (PARTITION BY tramite_id ORDER BY min(turn))::INT AS version_no,
    min(cutoff_at) AS valid_from,
    last(next_cutoff_at ORDER BY turn) AS valid_to,
    estado_tramite,
    decision,
    n_tareas,
    dias_habiles_sgc
FROM runs
GROUP BY tramite_id, estado_tramite, decision, n_tareas, dias_habiles_sgc, run
