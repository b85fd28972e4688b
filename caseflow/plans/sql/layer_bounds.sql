-- uses: layer_shapes, feature_envelopes
SELECT
    layer,
    if(layer = 'river', 'EPSG:3116', 'EPSG:9377') AS src_crs,
    count(fid) AS n_features,
    count(fid) - count(west) AS n_empty,
    count(*) FILTER (in_box) AS n_in_box,
    min(west) AS west,
    min(south) AS south,
    max(east) AS east,
    max(north) AS north
FROM (SELECT unnest(['municipality', 'urban', 'river']) AS layer)
LEFT JOIN layer_shapes USING (layer)
LEFT JOIN feature_envelopes USING (layer, fid)
GROUP BY layer
