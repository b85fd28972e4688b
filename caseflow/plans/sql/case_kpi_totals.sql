-- uses: labelled_cases, text_forms
SELECT
    total_level::INT AS total_level,
    if(total_level & 4 > 0, '*', municipio) AS municipio,
    if(total_level & 2 > 0, '*', folded) AS clase,
    if(total_level & 1 > 0, '*', coalesce(anio_inicio::VARCHAR, '')) AS anio,
    count(*) AS n_cases,
    count(latitud) AS n_located,
    count(fecha_decide) AS n_decided,
    ((sum(dias_habiles_sgc * 10000)::HUGEINT // count(dias_habiles_sgc) + 50) // 100 * 0.01)::DECIMAL(18, 2)
        AS avg_days,
    max(dias_habiles_sgc) AS max_days
FROM (SELECT *, unnest(range(8)) AS total_level FROM labelled_cases)
JOIN text_forms ON raw IS NOT DISTINCT FROM clasificacion_permiso
GROUP BY 1, 2, 3, 4
