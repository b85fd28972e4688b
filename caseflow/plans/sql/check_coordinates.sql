-- uses: stage_tasks
WITH points AS (
    SELECT
        fila,
        tramite_id,
        unnest(['TRAMITE', 'VISITA']) AS origen_coordenada,
        unnest([[t.latitud, t.longitud], [t.latitudvisita, t.longitudvisita]]) AS typed,
        unnest([s.latitud, s.latitud_visita]) AS lat,
        unnest([s.longitud, s.longitud_visita]) AS lon
    FROM permit_tasks AS t
    JOIN stage_tasks AS s USING (fila)
),
filled AS (
    SELECT
        *,
        len([cell FOR cell IN typed IF NOT regexp_full_match(cell, '(?i)[\pZ\s]*(nan|none|nat)?[\pZ\s]*')])
            AS n_filled
    FROM points
)
SELECT
    origen_coordenada,
    CASE
        WHEN n_filled = 1 THEN 'half missing'
        WHEN lat IS NULL OR lon IS NULL THEN 'not a number'
        WHEN lon BETWEEN 5.9 AND 6.6 AND lat BETWEEN -75.7 AND -75.3 THEN 'swapped'
        WHEN 0 IN (lat, lon) THEN 'zero'
        ELSE 'outside'
    END AS fault,
    count(*) AS n_tasks,
    count(DISTINCT tramite_id) AS n_cases,
    min(fila) AS first_fila
FROM filled
WHERE n_filled > 0 AND (lat BETWEEN 5.9 AND 6.6 AND lon BETWEEN -75.7 AND -75.3) IS NOT TRUE
GROUP BY ALL
