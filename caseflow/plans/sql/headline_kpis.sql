-- uses: labelled_cases, build_group_map
SELECT
    count(*) AS n,
    count(latitud) AS gps,
    count(DISTINCT municipio) AS mun,
    ((sum(dias_habiles_sgc * 10000)::HUGEINT // count(dias_habiles_sgc) + 50) // 100 * 0.01)::DECIMAL(18, 2) AS avg_d,
    ((sum(horas_habiles_sgc * 10000)::HUGEINT // count(horas_habiles_sgc) + 50) // 100 * 0.01)::DECIMAL(18, 2) AS avg_h,
    (SELECT count(*) FROM permit_tasks) AS nt,
    (SELECT count(DISTINCT grupo_sgc) FROM build_group_map WHERE grupo_sgc <> 'Sin grupo') AS ng
FROM labelled_cases
