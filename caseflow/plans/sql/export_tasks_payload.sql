-- uses: task_history, dictionary_encode
SELECT
    tramite_id,
    step_no,
    tarea_orden,
    (SELECT code FROM dictionary_encode WHERE dictionary_name = 'n' AND label = trim(nombre)) AS n,
    inicio,
    fin,
    horas,
    dias,
    (SELECT code FROM dictionary_encode WHERE dictionary_name = 'g' AND label = trim(grupo)) AS g,
    (SELECT code FROM dictionary_encode WHERE dictionary_name = 'a' AND label = trim(agrupacion)) AS a,
    (SELECT code FROM dictionary_encode WHERE dictionary_name = 'p' AND label = trim(proceso)) AS p,
    contada,
    (SELECT code FROM dictionary_encode WHERE dictionary_name = 'et' AND label = trim(estado_tarea)) AS et
FROM task_history
