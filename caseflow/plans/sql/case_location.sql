-- uses: case_marts
SELECT tramite_id, latitud, longitud, origen_coordenada, n_points FROM case_marts WHERE extract_id IS NULL
