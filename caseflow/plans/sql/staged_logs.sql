-- uses: load_task_extract, load_text_extracts
-- The task log, whose extract_id is null, and the extracts under the silver names.
WITH renamed AS (
    SELECT
        extract_id,
        fila,
        codtramite AS tramite_id,
        codtarea AS tarea_id,
        orden AS tarea_orden,
        tarea AS tarea_nombre,
        procesotramite AS proceso,
        procesotarea AS proceso_tarea,
        clasificacionpermiso AS clasificacion_permiso,
        tipotramite AS tipo_tramite,
        estadotramite AS estado_tramite,
        estadotarea AS estado_tarea,
        estadosgc AS estado_sgc,
        agrupacion AS agrupacion_sgc,
        grupo,
        decision,
        municipio,
        cm AS codigo_municipio,
        iniciotramite AS fecha_inicio_tramite,
        terminatramite AS fecha_fin_tramite,
        iniciatarea AS fecha_inicia_tarea,
        finalizatarea AS fecha_finaliza_tarea,
        fechadecide AS fecha_decide,
        fechaautoinicio AS fecha_auto_inicio,
        aniodecide AS anio_decide,
        numerodecide AS numero_decide,
        longitud,
        latitud,
        longitudvisita AS longitud_visita,
        latitudvisita AS latitud_visita
    FROM (FROM load_task_extract UNION ALL BY NAME FROM load_text_extracts)
)
SELECT
    * EXCLUDE (longitud, latitud, longitud_visita, latitud_visita),
    CASE
        WHEN regexp_full_match(trim(COLUMNS('itud'), ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(COLUMNS('itud') AS DOUBLE))
            THEN try_cast(COLUMNS('itud') AS DOUBLE)
    END
FROM renamed
