-- uses: layer_shapes
-- The inverse projection by way of the footpoint latitude (Snyder 1987, Map Projections: A Working Manual, ch. 8).
WITH pieces AS (
    SELECT * EXCLUDE (coords), unnest(coords) AS piece, unnest(range(len(coords))) AS piece_no FROM layer_shapes
),
rings AS (SELECT * EXCLUDE (piece), unnest(piece) AS ring, unnest(range(len(piece))) AS ring_no FROM pieces),
vertices AS (
    SELECT
        * EXCLUDE (ring),
        unnest(ring) AS vertex,
        unnest(range(len(ring))) AS vertex_no,
        6378137e0 AS a,
        1 / (2 * 298.257222101e0 - 1) AS n,
        radians(lat0) AS p0
    FROM rings
),
rectified AS (
    SELECT
        *,
        4 * n / (1 + n) ^ 2 AS e2,
        p0 - (3 * n / 2 - 9 * n ^ 3 / 16) * sin(2 * p0) + 15 * n ^ 2 / 16 * sin(4 * p0) - 35 * n ^ 3 / 48 * sin(6 * p0)
            + (vertex.y - y0) / k0 / (a / (1 + n) * (1 + n ^ 2 / 4)) AS mu
    FROM vertices
),
footpoints AS (
    SELECT
        *,
        mu + (3 * n / 2 - 27 * n ^ 3 / 32) * sin(2 * mu) + 21 * n ^ 2 / 16 * sin(4 * mu)
            + 151 * n ^ 3 / 96 * sin(6 * mu) AS p
    FROM rectified
),
terms AS (
    SELECT
        *,
        e2 / (1 - e2) AS f2,
        f2 * cos(p) ^ 2 AS c,
        tan(p) ^ 2 AS t,
        1 - e2 * sin(p) ^ 2 AS w,
        (vertex.x - x0) * sqrt(w) / (a * k0) AS d
    FROM footpoints
)
SELECT
    layer,
    fid,
    piece_no::INT AS piece_no,
    ring_no::INT AS ring_no,
    vertex_no::INT AS vertex_no,
    lon0 + degrees((
        d - (1 + 2 * t + c) * d ^ 3 / 6 + (5 - 2 * c + 28 * t - 3 * c ^ 2 + 8 * f2 + 24 * t ^ 2) * d ^ 5 / 120
        - (61 + 662 * t + 1320 * t ^ 2) * d ^ 7 / 5040
    ) / cos(p)) AS lon,
    degrees(p - tan(p) * w / (1 - e2) * (
        d ^ 2 / 2 - (5 + 3 * t + 10 * c - 4 * c ^ 2 - 9 * f2) * d ^ 4 / 24
        + (61 + 90 * t + 298 * c + 45 * t ^ 2 - 252 * f2 - 3 * c ^ 2) * d ^ 6 / 720
    )) AS lat,
    a * radians(lon) AS merc_x,
    a * ln(tan(pi() / 4 + radians(lat) / 2)) AS merc_y
FROM terms
