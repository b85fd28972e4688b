-- uses: text_forms
SELECT
    fila,
    (SELECT title FROM text_forms WHERE raw = tarea) AS nombre,
    (SELECT title FROM text_forms WHERE raw = procesotramite) AS proceso,
    (SELECT title FROM text_forms WHERE raw = estadotarea) AS estado_tarea,
    (SELECT title FROM text_forms WHERE raw = estadotramite) AS estado_tramite,
    (SELECT title FROM text_forms WHERE raw = clasificacionpermiso) AS clase,
    coalesce((SELECT title FROM text_forms WHERE raw = t.agrupacion), 'Sin agrupación') AS agrupacion,
    coalesce((SELECT title FROM text_forms WHERE raw = estadosgc), 'Sin unidad SGC') AS unidad
FROM permit_tasks AS t
