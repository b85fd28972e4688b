-- uses: case_tiles
SELECT
    zoom,
    tile_x,
    tile_y,
    count(*) AS n_cases,
    count(*) FILTER (origen_coordenada = 'VISITA') AS n_visita,
    sum(dias_habiles_sgc)::DECIMAL(18, 4) AS total_days,
    avg(latitud) AS mean_lat,
    avg(longitud) AS mean_lon
FROM case_tiles
WHERE zoom <= 16
GROUP BY ALL
