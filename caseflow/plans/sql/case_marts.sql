-- uses: task_marts
-- The case mart of the task log, whose extract_id is null, and of every extract.
WITH tasks AS (
    SELECT
        *,
        CASE
            WHEN latitud BETWEEN 5.9 AND 6.6 AND longitud BETWEEN -75.7 AND -75.3 THEN 'TRAMITE'
            WHEN latitud_visita BETWEEN 5.9 AND 6.6 AND longitud_visita BETWEEN -75.7 AND -75.3 THEN 'VISITA'
        END AS origen_coordenada,
        row_number() OVER (ORDER BY tarea_orden NULLS LAST, tarea_id NULLS LAST, fila) AS place
    FROM task_marts
    WHERE tramite_id IS NOT NULL
),
totals AS (
    SELECT
        min(fecha_inicio_tramite) AS fecha_inicio_tramite,
        max(fecha_fin_tramite) AS fecha_fin_tramite,
        max(fecha_decide) AS fecha_decide,
        count(*) AS n_tareas,
        count(*) FILTER (contar_dias_habiles = 'SI') AS n_tareas_sgc,
        (sum(horas_habiles) FILTER (contar_dias_habiles = 'SI'))::DECIMAL(18, 4) AS horas_habiles_sgc,
        (sum(dias_habiles) FILTER (contar_dias_habiles = 'SI'))::DECIMAL(18, 4) AS dias_habiles_sgc,
        sum(horas_habiles)::DECIMAL(18, 4) AS horas_habiles_todas,
        count(origen_coordenada) AS n_points,
        max(place) AS last_place,
        max(place) FILTER (origen_coordenada IS NOT NULL) AS point_place
    FROM tasks
    GROUP BY extract_id, tramite_id
)
SELECT
    l.tramite_id,
    l.municipio,
    l.codigo_municipio,
    l.clasificacion_permiso,
    l.tipo_tramite,
    l.estado_tramite,
    l.decision,
    l.estado_sgc,
    l.agrupacion_sgc,
    l.anio_inicio,
    totals.* EXCLUDE (last_place, point_place),
    if(p.origen_coordenada = 'TRAMITE', p.latitud, p.latitud_visita) AS latitud,
    if(p.origen_coordenada = 'TRAMITE', p.longitud, p.longitud_visita) AS longitud,
    p.origen_coordenada,
    l.extract_id
FROM totals
JOIN tasks AS l ON l.place = last_place
LEFT JOIN tasks AS p ON p.place = point_place
