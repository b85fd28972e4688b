-- uses: task_marts, case_marts
WITH per_extract AS (
    SELECT
        extract_id,
        count(*) - count(tramite_id) AS case_id_not_null,
        count(*) - count(tarea_orden) AS order_not_null,
        count(*) FILTER (fecha_finaliza_tarea - fecha_inicia_tarea IS NOT NULL AND horas_habiles IS NULL)
            AS hours_present,
        count(*) FILTER (
            least(horas_habiles, horas_habiles_hasta_hoy, dias_habiles, dias_habiles_hasta_hoy, dias_habiles_mix) < 0
        ) AS durations_non_negative,
        count(*) FILTER (contar_dias_habiles NOT IN ('SI', 'NO')) AS flag_accepted,
        (SELECT count(*) FROM nonworking_days WHERE id_nolaboral IS NULL OR d_dia IS NULL) AS calendar_not_null,
        (SELECT count(*) FROM (SELECT 1 FROM nonworking_days GROUP BY id_nolaboral HAVING count(id_nolaboral) > 1))
            AS calendar_id_unique,
        (SELECT count(*) FROM (SELECT 1 FROM nonworking_days GROUP BY d_dia::DATE HAVING count(d_dia) > 1))
            AS calendar_date_unique,
        (
            SELECT count(*)
            FROM (SELECT extract_id FROM case_marts GROUP BY extract_id, tramite_id HAVING count(*) > 1) AS c
            WHERE c.extract_id = t.extract_id
        ) AS case_unique,
        (
            SELECT count(*)
            FROM case_marts AS c
            WHERE c.extract_id = t.extract_id AND (c.tramite_id IS NULL OR n_tareas IS NULL OR n_tareas_sgc IS NULL)
        ) AS case_not_null
    FROM task_marts AS t
    WHERE extract_id IS NOT NULL
    GROUP BY extract_id
)
SELECT *, max(failures) OVER (PARTITION BY extract_id) = 0 AS may_publish
FROM per_extract
UNPIVOT (failures FOR check_name IN (COLUMNS(* EXCLUDE (extract_id))))
