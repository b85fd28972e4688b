-- uses: build_group_map
SELECT
    grupo_sgc,
    row_number() OVER (ORDER BY count(*) DESC, grupo_sgc)::INT AS rank_no,
    count(*) AS n_entries,
    (SELECT count(*) FROM permit_tasks) AS total_raw,
    (SELECT count(*) FROM build_group_map) AS total_entries,
    (SELECT count(*) FROM build_group_map AS m WHERE m.grupo_sgc <> 'Sin grupo') AS total_classified,
    (SELECT count(*) FROM build_group_map AS m WHERE m.grupo_sgc = 'Sin grupo') AS total_unclassified
FROM build_group_map
GROUP BY grupo_sgc
