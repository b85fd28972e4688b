-- uses: case_tiles
SELECT
    x::INT AS tile_x,
    y::INT AS tile_y,
    x / 16384 * 360 - 180 AS west,
    degrees(2 * atan(exp(pi() * (1 - (y + 1) / 8192)))) - 90 AS south,
    (x + 1) / 16384 * 360 - 180 AS east,
    degrees(2 * atan(exp(pi() * (1 - y / 8192)))) - 90 AS north,
    (256 * (x - 4748))::INT AS pixel_x,
    (256 * (y - 7897))::INT AS pixel_y,
    (SELECT count(*) FROM case_tiles AS c WHERE zoom = 14 AND c.tile_x = x AND c.tile_y = y) AS n_cases
FROM (SELECT x, unnest(generate_series(7897, 7915)) AS y FROM generate_series(4748, 4764) AS tile_columns (x))
