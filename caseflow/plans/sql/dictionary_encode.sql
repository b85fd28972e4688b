-- uses: case_cards, group_stats, task_history
WITH sightings (dictionary_name, label, seen) AS (
    SELECT
        unnest(['m', 'g', 'a', 'c', 'e', 'o']),
        unnest([municipio, grupo, unidad, clase, estado, origen]),
        [1, tramite_id]
    FROM case_cards
    UNION ALL
    SELECT 'g', g, [2, rank_no] FROM group_stats
    UNION ALL
    SELECT
        unnest(['n', 'g', 'a', 'p', 'et']),
        unnest([nombre, grupo, agrupacion, proceso, estado_tarea]),
        [3, tramite_id, step_no]
    FROM task_history
)
SELECT
    dictionary_name,
    (row_number() OVER (PARTITION BY dictionary_name ORDER BY min(seen)) - 1)::INT AS code,
    trim(s.label) AS label
FROM sightings AS s
WHERE trim(s.label) <> ''
GROUP BY dictionary_name, trim(s.label)
