-- uses: case_mart
-- The tile of every located case at zooms 10 to 18.
SELECT
    *,
    floor(2 ^ zoom * (longitud + 180) / 360)::INT AS tile_x,
    floor(2 ^ zoom * (1 - ln(tan(pi() / 4 + radians(latitud) / 2)) / pi()) / 2)::INT AS tile_y
FROM (SELECT *, unnest(range(10, 19))::INT AS zoom FROM case_mart WHERE latitud IS NOT NULL)
