-- uses: timed_tasks, text_forms
SELECT fila, check_name, tramite_id
FROM (
    SELECT
        fila,
        tramite_id,
        fecha_inicia_tarea IS NOT NULL AND fecha_finaliza_tarea IS NOT NULL AND horas_habiles IS NULL AS hours_present,
        fecha_inicia_tarea IS NULL AND fecha_finaliza_tarea IS NOT NULL AS start_present,
        folded = 'terminada' AND fecha_finaliza_tarea IS NULL AS end_present,
        least(horas_habiles, horas_habiles_hasta_hoy, dias_habiles, dias_habiles_hasta_hoy, dias_habiles_mix) < 0
            AS durations_non_negative,
        fecha_finaliza_tarea < fecha_inicia_tarea AS elapsed_non_negative
    FROM timed_tasks
    JOIN text_forms ON raw IS NOT DISTINCT FROM estado_tarea
)
UNPIVOT (fails FOR check_name IN (COLUMNS(* EXCLUDE (fila, tramite_id))))
WHERE fails
