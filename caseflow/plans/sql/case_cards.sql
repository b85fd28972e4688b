-- uses: labelled_cases, dominant_labels, text_forms
SELECT
    tramite_id,
    municipio,
    grupo,
    unidad,
    (SELECT title FROM text_forms WHERE raw = clasificacion_permiso) AS clase,
    (SELECT title FROM text_forms WHERE raw = estado_tramite) AS estado,
    n_tareas,
    n_tareas_sgc,
    round(horas_habiles_sgc, 2)::DECIMAL(18, 2) AS horas,
    round(dias_habiles_sgc, 2)::DECIMAL(18, 2) AS dias,
    round(latitud::VARCHAR::DECIMAL(18, 14), 6)::DOUBLE AS lat,
    round(longitud::VARCHAR::DECIMAL(18, 14), 6)::DOUBLE AS lon,
    origen_coordenada AS origen
FROM labelled_cases
JOIN dominant_labels USING (tramite_id)
