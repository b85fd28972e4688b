-- uses: case_mart
SELECT
    count(*) AS tramites,
    count(latitud) AS con_coordenadas,
    count(DISTINCT municipio) AS municipios,
    ((sum(dias_habiles_sgc * 10000)::HUGEINT // count(dias_habiles_sgc) + 50) // 100 * 0.01)::DECIMAL(18, 2)
        AS avg_dias_habiles_sgc
FROM case_mart
