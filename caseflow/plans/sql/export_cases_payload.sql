-- uses: case_cards, dictionary_encode
SELECT
    tramite_id,
    (SELECT code FROM dictionary_encode WHERE dictionary_name = 'm' AND label = trim(municipio)) AS m,
    (SELECT code FROM dictionary_encode WHERE dictionary_name = 'g' AND label = trim(grupo)) AS g,
    (SELECT code FROM dictionary_encode WHERE dictionary_name = 'a' AND label = trim(unidad)) AS a,
    (SELECT code FROM dictionary_encode WHERE dictionary_name = 'c' AND label = trim(clase)) AS c,
    (SELECT code FROM dictionary_encode WHERE dictionary_name = 'e' AND label = trim(estado)) AS e,
    n_tareas,
    n_tareas_sgc,
    horas,
    dias,
    lat,
    lon,
    (SELECT code FROM dictionary_encode WHERE dictionary_name = 'o' AND label = trim(origen)) AS o
FROM case_cards
