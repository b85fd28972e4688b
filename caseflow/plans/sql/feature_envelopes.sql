-- uses: reproject_features
-- The envelope in degrees of every feature that has a vertex.
SELECT
    layer,
    fid,
    min(lon) AS west,
    min(lat) AS south,
    max(lon) AS east,
    max(lat) AS north,
    west <= -75.28 AND east >= -75.70 AND south <= 6.52 AND north >= 6.04 AS in_box
FROM reproject_features
GROUP BY layer, fid
