-- uses: task_mart
-- The log is replayed for every month.
WITH months AS (
    SELECT last_day(unnest(generate_series(DATE '2018-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))) AS month_end
),
logs AS (
    SELECT
        month_end,
        tramite_id,
        tarea_orden,
        translate(upper(trim(tarea_nombre, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS milestone,
        fecha_inicia_tarea AS started,
        CASE WHEN fecha_finaliza_tarea::DATE <= month_end THEN fecha_finaliza_tarea END AS ended,
        CASE WHEN fecha_decide::DATE <= month_end THEN fecha_decide END AS decided,
        CASE WHEN ended IS NOT NULL THEN horas_habiles END AS task_hours,
        CASE WHEN ended IS NOT NULL THEN dias_habiles END AS task_days
    FROM task_mart
    JOIN months ON coalesce(fecha_inicia_tarea, fecha_finaliza_tarea)::DATE <= month_end
),
anchored AS (
    SELECT
        *,
        coalesce(
            min(tarea_orden) FILTER (milestone = 'AUTO DE INICIO') OVER whole_case,
            min(tarea_orden) FILTER (milestone = 'ACTUACION JURIDICA') OVER whole_case
        ) AS orden_inicio_conteo,
        tarea_orden >= orden_inicio_conteo
            AND (decided IS NULL OR started::DATE <= decided::DATE AND ended::DATE <= decided::DATE) AS counted
    FROM logs
    WINDOW whole_case AS (PARTITION BY month_end, tramite_id)
)
SELECT
    month_end,
    tramite_id,
    orden_inicio_conteo,
    count(*) AS n_tareas,
    count(*) FILTER (counted) AS n_tareas_sgc,
    count(*) FILTER (ended IS NULL) AS n_open,
    (sum(task_hours) FILTER (counted))::DECIMAL(18, 4) AS horas_habiles_sgc,
    (sum(task_days) FILTER (counted))::DECIMAL(18, 4) AS dias_habiles_sgc,
    max(decided) AS fecha_decide
FROM anchored
GROUP BY month_end, tramite_id, orden_inicio_conteo
