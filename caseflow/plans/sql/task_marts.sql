-- uses: staged_logs, working_spans
-- The task mart of the task log, whose extract_id is null, and of every extract.
WITH timed AS (
    SELECT
        t.*,
        closed.span_hours AS horas_habiles,
        so_far.span_hours AS horas_habiles_hasta_hoy,
        closed.span_days AS dias_habiles,
        so_far.span_days AS dias_habiles_hasta_hoy,
        coalesce(closed.span_days, so_far.span_days) AS dias_habiles_mix,
        translate(upper(trim(tarea_nombre, ' ')), 'ÁÉÍÓÚÜÑ', 'AEIOUUN') AS milestone
    FROM staged_logs AS t
    LEFT JOIN working_spans AS closed
        ON closed.span_start = fecha_inicia_tarea AND closed.span_end = fecha_finaliza_tarea
    LEFT JOIN working_spans AS so_far
        ON so_far.span_start = fecha_inicia_tarea
        AND so_far.span_end = least(fecha_finaliza_tarea, TIMESTAMP '2026-07-01 12:00:00')
),
anchored AS (
    SELECT
        * EXCLUDE (milestone),
        coalesce(
            min(tarea_orden) FILTER (milestone = 'AUTO DE INICIO') OVER whole_case,
            min(tarea_orden) FILTER (milestone = 'ACTUACION JURIDICA') OVER whole_case
        ) AS orden_inicio_conteo
    FROM timed
    WINDOW whole_case AS (PARTITION BY extract_id, tramite_id)
)
SELECT
    *,
    CASE
        WHEN orden_inicio_conteo IS NULL OR tarea_orden < orden_inicio_conteo THEN 'NO'
        WHEN fecha_decide IS NULL THEN 'SI'
        WHEN fecha_inicia_tarea::DATE <= fecha_decide::DATE AND fecha_finaliza_tarea::DATE <= fecha_decide::DATE
            THEN 'SI'
        ELSE 'NO'
    END AS contar_dias_habiles,
    year(fecha_inicio_tramite)::INT AS anio_inicio,
    month(fecha_inicio_tramite)::INT AS mes_inicio
FROM anchored
