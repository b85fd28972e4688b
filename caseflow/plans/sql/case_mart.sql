-- uses: case_marts
SELECT * EXCLUDE (extract_id, n_points) FROM case_marts WHERE extract_id IS NULL
