-- The three shape tables with the parameters of their grids.
SELECT *
FROM (
    SELECT 'municipality' AS layer, fid, geom.coords, 'EPSG:9377' AS src_crs FROM municipality_shapes
    UNION ALL SELECT 'urban', fid, geom.coords, 'EPSG:9377' FROM urban_shapes
    UNION ALL SELECT 'river', fid, geom.coords, 'EPSG:3116' FROM river_shapes
)
JOIN (
    VALUES
        ('EPSG:9377', 4e0, -73e0, 0.9992e0, 5e6, 2e6),
        ('EPSG:3116', 4.596200416666666e0, -74.07750791666666e0, 1e0, 1e6, 1e6)
) AS grids (src_crs, lat0, lon0, k0, x0, y0) USING (src_crs)
