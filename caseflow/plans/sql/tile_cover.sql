-- uses: feature_envelopes
WITH ranges AS (
    SELECT
        layer,
        fid,
        [floor(16384 * (lon + 180) / 360)::INT FOR lon IN [west, east]] AS xs,
        [floor(8192 * (1 - asinh(tan(radians(lat))) / pi()))::INT FOR lat IN [north, south]] AS ys
    FROM feature_envelopes
)
SELECT layer, fid, tile_x, unnest(generate_series(ys[1], ys[2]))::INT AS tile_y
FROM (SELECT *, unnest(generate_series(xs[1], xs[2]))::INT AS tile_x FROM ranges)
