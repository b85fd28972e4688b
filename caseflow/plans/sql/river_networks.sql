WITH RECURSIVE ends AS (
    SELECT fid, rio, unnest([line[1], line[-1]]) AS vertex
    FROM (SELECT fid, rio, unnest(flatten(geom.coords)) AS line FROM river_shapes)
    WHERE len(line) > 0
),
links AS (SELECT DISTINCT a.fid AS here, b.fid AS there FROM ends AS a JOIN ends AS b USING (vertex)),
reached (fid, origin) AS (
    SELECT fid, fid FROM ends
    UNION SELECT there, origin FROM reached JOIN links ON here = fid AND origin < there
)
SELECT
    fid,
    network_id,
    count(*) OVER network AS n_reaches,
    count(*) FILTER (rio = 1) OVER network AS n_main
FROM (SELECT fid, min(origin) AS network_id FROM reached GROUP BY fid)
JOIN river_shapes USING (fid)
WINDOW network AS (PARTITION BY network_id)
