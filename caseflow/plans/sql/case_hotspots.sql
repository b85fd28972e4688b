-- uses: case_tiles
WITH RECURSIVE placed AS (SELECT tramite_id, tile_x, tile_y FROM case_tiles WHERE zoom = 18),
neighbours AS (
    SELECT a.tramite_id AS here, b.tramite_id AS there
    FROM placed AS a
    JOIN placed AS b ON abs(a.tile_x - b.tile_x) <= 1 AND abs(a.tile_y - b.tile_y) <= 1
),
reached (tramite_id, origin) AS (
    SELECT tramite_id, tramite_id FROM placed
    UNION SELECT there, origin FROM reached JOIN neighbours ON here = tramite_id AND origin < there
)
SELECT
    *,
    count(*) OVER (PARTITION BY hotspot_id) AS n_cases,
    count(DISTINCT (tile_x, tile_y)) OVER (PARTITION BY hotspot_id) AS n_tiles
FROM placed
JOIN (SELECT tramite_id, min(origin) AS hotspot_id FROM reached GROUP BY ALL) USING (tramite_id)
