-- uses: case_mart, case_cards, task_history, text_forms
SELECT
    tramite_id, step_no, municipio, clase, estado, c.dias AS case_dias, lat, lon,
    nombre, inicio, fin, h.horas, h.grupo, contada
FROM case_cards AS c
JOIN task_history AS h USING (tramite_id)
WHERE tramite_id IN (
    SELECT tramite_id FROM case_mart JOIN text_forms ON raw = clasificacion_permiso AND folded LIKE '%agua%'
)
